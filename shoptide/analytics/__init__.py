"""Analytics queries over shop events, implemented as DataFrame transformations."""
