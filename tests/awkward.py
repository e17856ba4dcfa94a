"""Small test tables with events concentrated on boundary conditions.

All data is synthetic, including the IP addresses and malformed lines. The tables have few keys and many ties, nulls,
duplicates and extreme values. Rows are listed in arrival order and are at most ``MAX_DELAY_S`` seconds late.
"""

import random
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

MAX_DELAY_S = 12
ACCESS_MAX_DELAY_S = 700

SMALLEST, GREATEST = -(2**63), 2**63 - 1
SHOP_MIDNIGHT = 1_741_536_000

# A gap of this length is shortened to end exactly on a window boundary.
_WINDOW_STEP = 300

_MALFORMED_LINES = [
    "",
    ",,,,",
    "user_id,item_id,category_id,behavior,epoch_s",
    "1;2;3;pv;4",
    '"1",2,3,4,5',
    " 1,2,3,4,5",
    "1.0,2,3,4,5",
    "١,2,3,4,5",
    f"{GREATEST + 1},2,3,4,5",
    "1,2,-1,-1,-1",
    "1,2,4000000001,4000000001,4000000001",
    "1,2,3\n,4\n,5\n",
    "1,2,-2147483649,y,5",
    "1,2",
    "192.0.2.1 - - 30/02/2025:10:00:00 +0000 GET /",
    "192.0.2.1 - - 1/3/2025:10:00:00 +0000 GET /",
    "192.0.2.1 - - 01/03/2025:23:59:60 +0000 GET /",
    "192.0.2.1 - - 01/03/2025:24:00:00 +0000 GET /",
    "192.0.2.1 - - 31/12/1969:23:59:59 +0000 GET /",
    "192.0.2.1 - - 01/03/2025:10:00:00 +0000 GET ",
    "192.0.2.1 - - 01/03/2025:10:00:00 +0000 GET",
]


def generate_edge_case_tables(seed: int, size: int = 400) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def pick(common: Sequence, *rare):
        return rng.choice([None, *rare] if rng.random() < 0.08 else common)

    def arrivals(
        make_fields: Callable[[], tuple],
        gaps: Sequence[int],
        delays: Sequence[int],
        count: int = size,
    ) -> list[tuple]:
        """Generate rows in arrival order, with the event time as the last field.

        Event times are centred on the shop's local midnight and include both bounds of the valid range.
        """
        steps = [rng.choice(gaps) for _ in range(count)]
        arrival_time = SHOP_MIDNIGHT - sum(steps) // 2
        rows = [(*make_fields(), 0) for _ in range(4)]
        for step in steps:
            arrival_time += step
            if step == _WINDOW_STEP:
                arrival_time -= arrival_time % _WINDOW_STEP
            event_time = arrival_time - (
                rng.choice(delays) if rng.random() < 0.2 else 0
            )
            if rng.random() < 0.03:
                event_time = rng.choice([None, -1, 4_000_000_001, arrival_time * 1000])
            rows += [(*make_fields(), event_time)] * (2 if rng.random() < 0.05 else 1)
        return rows + [(*make_fields(), 4_000_000_000) for _ in range(4)]

    def pick_user_id():
        return pick([1, 1, 2, 3], 0, -5, SMALLEST, GREATEST)

    def pick_tx_id():
        return pick(
            [f"t{i}" for i in range(12)], "", "T1", "t1 ", f"once{rng.random()}"
        )

    def pick_ip():
        return pick(
            ["192.0.2.1", "192.0.2.2"],
            "",
            "2001:db8::1",
            f"198.51.100.{rng.randrange(9)}",
        )

    def pick_url():
        return pick(
            ["/", "/a", "/b", "/c", "/d"],
            "",
            "/a.css",
            "/a.css?v=1",
            "/a.CSS",
            "/a.json",
            "/～",
            "/😀",
        )

    delays = [1, 2, 3, 4, MAX_DELAY_S]
    behavior_gaps = [0] * 8 + [1, 1, 299, 300, 300, 600, 899, 900, 1800, 1801]
    feeds = {
        "behavior": arrivals(
            lambda: (
                pick_user_id(),
                pick([1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7], SMALLEST),
                pick([1, 2], -(2**31)),
                pick(["pv", "pv", "pv", "cart", "buy"], "fav", "PV", "pv ", ""),
            ),
            behavior_gaps,
            delays,
        ),
        "access": arrivals(
            lambda: (pick_ip(), pick(["-"]), pick(["GET"], "POST", "get"), pick_url()),
            [0, 0, 1, 1, 4, 5, 30],
            [1, 2, 6, 60, 61, 62, 300, 656, 660, 661, ACCESS_MAX_DELAY_S],
        ),
        "ad_click": arrivals(
            lambda: (
                pick_user_id(),
                pick([1], *range(2, 9)),
                pick(["north", "south"], "", "North"),
                pick(["port"]),
            ),
            [0, 0, 1, 30],
            delays,
            count=2 * size,
        ),
        "login": arrivals(
            lambda: (
                pick_user_id(),
                pick_ip(),
                pick(["fail"] * 4 + ["success"], "FAIL", ""),
            ),
            [0, 0, 0, 1, 1, 2, 3],
            delays,
        ),
        "order": arrivals(
            lambda: (
                pick([1, 2, 3], *range(4, 20)),
                pick(["create", "pay"], "refund", "Pay"),
                pick_tx_id(),
            ),
            [0] * 16 + [1, 1, 2, 3, 450, 450, 899, 900],
            delays,
        ),
    }
    feeds["receipt"] = [
        (
            tx_id,
            pick(["card", "wallet"], ""),
            event_time and event_time + rng.choice([-4, -3, 0, 0, 5, 6]),
        )
        for _, _, tx_id, event_time in sorted(
            feeds["order"], key=lambda row: row[-1] or 0
        )
        if rng.random() < 0.6
    ]
    marketing_rows = arrivals(
        lambda: (
            pick(range(-20, 20)),
            pick(["CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL"], "uninstall", ""),
            pick(["store", "chat"], ""),
        ),
        [0] * 8 + [1, 5, 400],
        delays,
    )

    tables = {f"{feed}_events": _with_seq(rows) for feed, rows in feeds.items()}
    tables["access_events"] = _with_seq(
        [(*row[:2], row[4] and row[4] * 1000, *row[2:4]) for row in feeds["access"]]
    )
    tables["marketing_events"] = [
        (*row, ts and ts * 1000 + rng.choice([0, 0, 999]))
        for *row, ts in marketing_rows
    ]
    lines = {
        feed: _generate_log_lines(feed, rows, rng) for feed, rows in feeds.items()
    } | {"Login": ["1,192.0.2.1,fail,5"]}
    interleaved = sorted(
        (i / len(feed_lines), feed, line)
        for feed, feed_lines in lines.items()
        for i, line in enumerate(feed_lines)
    )
    tables["log_lines"] = _with_seq([(feed, line) for _, feed, line in interleaved])
    tables["behavior_messages"] = _generate_messages(lines["behavior"], rng)
    tables["fraud_reviews"] = [
        (0, True),
        (1, True),
        (2, False),
        (3, None),
        (-5, False),
        (99, True),
    ]
    return tables


def _with_seq(rows: Sequence[tuple]) -> list[tuple]:
    return [(7 * i - 500, *row) for i, row in enumerate(rows)]


def _generate_log_lines(
    feed: str, rows: Sequence[tuple], rng: random.Random
) -> list[str]:
    lines = ["\ufeffheader", *_MALFORMED_LINES]
    for row in rows:
        fields = ["" if value is None else str(value) for value in row]
        if feed == "access":
            event_time = datetime.fromtimestamp(
                min(-1 if row[4] is None else row[4], 5_000_000_000), UTC
            )
            lines.append(
                " ".join(
                    [
                        *fields[:2],
                        "-",
                        f"{event_time:%d/%m/%Y:%H:%M:%S}",
                        "+0800",
                        *fields[2:4],
                    ]
                )
            )
        else:
            lines.append(
                rng.choice([""] * 20 + ["+", "00"])
                + ",".join(fields)
                + rng.choice([""] * 20 + [",x,"])
            )
    return lines


def _generate_messages(lines: Sequence[str], rng: random.Random) -> list[tuple]:
    payloads = [
        None,
        b"\xff\xfe",
        b"1,2,3,pv\xed\xa0\x80,5",
        *(line.encode() for line in lines),
    ]
    messages = []
    for i, payload in enumerate(payloads):
        messages.append(
            (
                i // 2,
                i % 2,
                payload,
                datetime.fromtimestamp(SHOP_MIDNIGHT - 100 + i, UTC),
            )
        )
        if rng.random() < 0.1:
            messages.append(rng.choice(messages))
    return messages
