"""Readers for stored event tables, raw text logs, message topics and sockets."""
