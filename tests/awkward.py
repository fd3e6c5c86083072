"""Small synthetic test datasets covering edge cases and corrupt rows.

The data is skewed, with about a third of all rows in source 1. Timestamps fall on hour, day and
daylight saving boundaries, and ids include negative and extreme values.
"""

import json
import random
from datetime import datetime, timedelta

from clareira import AMAZON

SOURCE_IDS = [1] * 4 + [2, 3, 4, 5, 0, -7, 2**62]
EDGE_CASE_CELLS = [
    *(
        None,
        "",
        " ",
        "\t",
        "\xa0",
        "\N{IDEOGRAPHIC SPACE}",
        "None",
        " None",
        "None\n",
        "null",
    ),
    *(
        "n/d",
        "-",
        "--5",
        "10-11",
        "-0",
        "0",
        "007",
        "-5",
        "+5",
        "1.234",
        "1\xa0234",
        "12,5",
    ),
    *(
        "42 km2",
        "\N{MINUS SIGN}7",
        "\N{FULLWIDTH DIGIT ONE}",
        "2147483647",
        "-2147483648",
    ),
    *(
        "2147483648",
        "9" * 25,
        '"7"',
        "d'eli",
        "'9\"",
        "9\\",
        "a,b",
        "8\n(rev.)",
        "#3",
        ": None",
    ),
    *(
        "\x7f1",
        "\N{DECIDUOUS TREE}4",
        "\U000e0001",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "é" * 3000,
    ),
]
EDGE_CASE_PERIODS = [
    *(
        None,
        "",
        " ",
        "None",
        "Média",
        "2003*",
        " 2004 ",
        "2005\n",
        "0000",
        "9999",
        "20011",
    ),
    *("2024-02", "2024-13", "0000-01", "2024-02-29", "2023-02-29", "2001-2002", "-"),
]
PERCENTS = [
    *("-12%", "13%", "12%", "0%", "-0%", "+9%"),
    *("3,5%", "12.5%", "%%-50.49%", "100%", "5 %", ""),
]
TIME_DELTAS = [
    timedelta(seconds=count) for count in (0, 1, 60, 120, 3600, 86_400, 2_678_400)
]
START_TIMES = [
    datetime(2026, 3, 8, 1, 59),
    datetime(2026, 10, 31, 23, 59),
    datetime(1969, 12, 31, 23, 59),
]
CONFIRMATION_ANSWERS = {1: "s", 2: "S", 3: "s ", 4: None, 0: "sim", -7: "s", 99: "s"}


def generate_datasets() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    sites, fetches = _generate_sites_and_fetches(rng)
    return {
        "sites": sites,
        "page_fetches": fetches,
        "csv_files": _generate_csv_files(rng),
        "staged_rows": _generate_staged_rows(rng),
        "stored_rows": _generate_stored_rows(rng),
        "topic_messages": _generate_messages(rng),
        "purge_answers": list(CONFIRMATION_ANSWERS.items()),
        "delete_requests": _generate_delete_requests(rng),
    }


def _random_timestamp(rng):
    jitter = timedelta(microseconds=rng.choice([0, 0, 1, -1]))
    return (
        rng.choice(START_TIMES)
        + rng.choice(TIME_DELTAS)
        + rng.choice(TIME_DELTAS[:6])
        + jitter
    )


def _random_cell(rng, edge_case_rate=0.12):
    return (
        rng.choice(EDGE_CASE_CELLS)
        if rng.random() < edge_case_rate
        else str(rng.choice([8, 9, 16, 24, 200]))
    )


def _random_period(rng):
    return (
        rng.choice(EDGE_CASE_PERIODS)
        if rng.random() < 0.2
        else str(rng.randint(2000, 2006))
    )


def _table(rng):
    edge_case_rate = rng.choice([0, 0.12, 0.6])
    base_cells = [_random_cell(rng, edge_case_rate) for _ in AMAZON.measures]
    body = [
        [
            _random_period(rng),
            *[
                _random_cell(rng, edge_case_rate) if rng.random() < 0.1 else cell
                for cell in base_cells
            ],
        ]
        for _ in range(rng.choice([0, 1, 2, 6, 9]))
    ]
    footer = [
        "Var. 2005-2006*",
        *[rng.choice(PERCENTS + EDGE_CASE_CELLS[:3]) for _ in AMAZON.measures],
    ]
    return body + [footer] if rng.random() < 0.8 or not body else body


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 8) + [rows[0]] * 20
    rng.shuffle(rows)
    return rows


def _generate_staged_rows(rng):
    snapshots = {
        (rng.choice(SOURCE_IDS), _random_timestamp(rng)): _table(rng) for _ in range(90)
    }
    unchanged_table = _table(rng)
    snapshots.update(
        {(6, START_TIMES[0] + delta): unchanged_table for delta in TIME_DELTAS}
    )
    rows = [
        (*snapshot, 2 * index + 1, *cells)
        for snapshot, table in snapshots.items()
        for index, cells in enumerate(table)
    ]
    return _add_duplicates(rng, rows)


def _generate_stored_rows(rng):
    rows = {}
    for source in [*set(SOURCE_IDS) - {5}, *range(10, 24)]:
        cells = [_random_cell(rng) for _ in AMAZON.measures]
        for period in [*map(str, range(1996, 2016)), *EDGE_CASE_PERIODS[1:]]:
            if rng.random() < 0.85:
                cells = (
                    cells
                    if rng.random() < 0.3
                    else [_random_cell(rng) for _ in AMAZON.measures]
                )
                rows[source, period] = cells
    rows.update({(30, str(year)): ["5"] * 9 + [None] for year in range(2000, 2012)})
    rows.update({(31, str(year)): [None] * 10 for year in range(2000, 2003)})
    rows.update({(32, f"2024-{month:02d}"): ["1"] * 10 for month in range(1, 13)})
    for source in (33, 34):
        rows.update({(source, str(year)): ["0"] * 10 for year in range(1990, 1995)})
    footer_keys = [
        "2001-2002",
        "2002-2003",
        "2002-11-2002-12",
        "2002-12-30-2002-12-31",
        "2002-20",
    ]
    rows.update({(35, key): ["-5"] * 10 for key in footer_keys})
    rows.update(
        {(36, "2000"): ["1"] * 9 + ["9"], (36, "2001"): ["n/d"] + ["1"] * 8 + ["12"]}
    )
    # A chain of mirror sources with non-monotonic ids, and two sources one shared year short of a match.
    for position, source in enumerate([47, 41, 46, 42, 45, 43, 44]):
        rows.update(
            {(source, str(1900 + 3 * position + i)): ["7"] * 10 for i in range(6)}
        )
    rows.update(
        {
            (source, str(year)): ["3"] * 10
            for source in (50, 51)
            for year in (1950, 1951)
        }
    )
    return [(*key, *cells) for key, cells in rows.items()]


def _random_payload(rng, state):
    values = [_random_period(rng), state, _random_cell(rng, 0.08)]
    values.append(_random_cell(rng, 0.08) if rng.random() < 0.2 else "1")
    record = dict(zip(AMAZON.record_fields, values))
    payload = str(record).encode()
    if rng.random() < 0.93:
        return payload
    reordered = str(dict(reversed(record.items()))).encode()
    numeric = str({**record, "area_total": -12}).encode()
    corrupt = [
        None,
        b"",
        b"{}",
        payload[:-1],
        payload + b"\n",
        payload.replace(b"0", b"\xff", 1),
    ]
    return rng.choice([*corrupt, json.dumps(record).encode(), reordered, numeric])


def _generate_messages(rng):
    rows, offset = [], -5000
    for _ in range(170):
        source = rng.choice(SOURCE_IDS)
        sent_at = _random_timestamp(rng)
        period = _random_period(rng)
        topic = "dados" if rng.random() < 0.95 else rng.choice(["Dados", "dados_teste"])
        for state in [*AMAZON.states, rng.choice(["PARA", "outros", ""])]:
            offset += rng.choice([1] * 20 + [2**21] * 3 + [2**41])
            key = rng.choice(
                [state.encode()] * 12 + [None, b"\xffacre", "Pará".encode()]
            )
            payload = _random_payload(rng, state)
            if (
                payload
                and period
                and period.isdigit()
                and payload.startswith(b"{'ano': '20")
            ):
                payload = b"{'ano': '" + period.encode() + payload[13:]
            if rng.random() < 0.96:
                rows.append((offset, topic, source, sent_at, key, payload))
    same_offset_other_topic = (rows[1][0], "other", *rows[1][2:])
    return _add_duplicates(rng, [*rows, same_offset_other_topic])


def _generate_delete_requests(rng):
    answers = ["s", "S", "s", "n", " s", "", None]
    rows = [
        (
            request_id,
            rng.choice(SOURCE_IDS),
            _random_period(rng),
            rng.choice(answers),
            _random_timestamp(rng),
        )
        for request_id in range(150)
    ]
    return _add_duplicates(rng, rows)


def _random_csv_text(rng, records):
    def format_field(cell):
        cell = cell or ""
        needs_quotes = any(char in cell for char in ',"\n') or rng.random() < 0.1
        return '"' + cell.replace('"', '""') + '"' if needs_quotes else cell

    line_end = rng.choice(["\r\n", "\r\n", "\n", "\n\r\n"])
    text = line_end.join(",".join(map(format_field, record)) for record in records)
    return rng.choice(["", "", "\n"]) + text + rng.choice([line_end, ""])


def _generate_csv_files(rng):
    columns = list(AMAZON.columns)
    headers = [columns] * 6 + [
        columns[::-1],
        columns[1:],
        columns[:-1],
        [name.upper() for name in columns],
        [*columns[:3], "acre", *columns[4:], "ano"],
        ["ano", "Pará", "", "d'eli", "area_total"],
        ["ano", "area_total"],
    ]
    contents = []
    for _ in range(25):
        table = [
            (row + ["extra"])[: rng.choice([11] * 8 + [2, 12])] for row in _table(rng)
        ]
        contents.append([rng.choice(headers), *table])
    texts = [
        _random_csv_text(rng, rng.choice(contents[:2] * 15 + contents))
        for _ in range(70)
    ]
    header = ",".join(columns)
    texts += [
        "",
        "\r\n\n",
        header,
        f'{header}\n""\n ,\n20"01,"1"2,"3""',
        f'{header}\n2002,"4\n5,6',
    ]
    return [
        (9 - i, rng.choice(SOURCE_IDS), _random_timestamp(rng), text)
        for i, text in enumerate(texts)
    ]


def _random_page(rng):
    def render_cell(text):
        text = (text or "").replace("&", "&amp;").replace("<", "&lt;")
        templates = ["<td>{}</td>"] * 6 + [
            "<TH scope=row> {} </TH>",
            "<td>&nbsp;<b>{}</b><br> 1<!-- 2 --></td>",
            "<td title='a > b'>{}<script>if (1 < 2) w('<td>3</td>')</script></td>",
            "<td>{}<table><tr><td>in</td></tr></table></td>",
            "<td>{}</span> &lt; 1 < 2<img src=x/></td>",
            "<td><p>{}</td>",
            "<td/>",
        ]
        return rng.choice(templates).format(text)

    rows = [["Período"], *[row[: rng.choice([11] * 6 + [0, 3])] for row in _table(rng)]]
    rows = rows[: rng.choice([0, 1] + [99] * 8)]
    row_ends = ["</tr>"] * 20 + [""]
    body = "".join(
        f"<tr>{''.join(map(render_cell, row))}{rng.choice(row_ends)}" for row in rows
    )
    opening_tag = rng.choice(
        ['<table class="plain mceItemTable">'] * 5
        + [
            "<TABLE id=t CLASS=' plain\n mceItemTable '>",
            '<table class="mceItemTable plain">',
        ]
        + [
            '<table data-class="plain mceItemTable">',
            '<table class="plain mceItemTable wide">',
        ]
    )
    decoy_table = '<table class="plain mceItemTable"><tr><td>decoy</td></tr></table>'
    charset, meta_tag = rng.choice(
        [
            ("utf-8", ""),
            ("utf-8", '<meta charset="no-such-charset">'),
            ("utf-8", "<!-- <meta charset=iso-8859-1> -->"),
            ("latin-1", ""),
            ("latin-1", "<META CHARSET=ISO-8859-1>"),
            (
                "latin-1",
                '<meta http-equiv="Content-Type" content="text/html; charset=iso-8859-1">',
            ),
        ]
    )
    trailing_html = rng.choice(
        ["</table>" + decoy_table, "</div><tr><td>outside</td></tr>", "<tr><td>1"]
    )
    page = f"<!DOCTYPE html><head>{meta_tag}</head><!-- {decoy_table} --><div>{opening_tag}{body}{trailing_html}"
    return page.encode(charset, "xmlcharrefreplace")


def _generate_sites_and_fetches(rng):
    def make_url(path):
        return f"http://tables.invalid/{path}"

    fetches = []
    for _ in range(260):
        source = rng.choice(SOURCE_IDS)
        status = rng.choice([200] * 4 + [None, 204, 404, 503, 503, 301, 308])
        redirect_url = make_url(rng.choice(SOURCE_IDS)) if rng.random() < 0.7 else None
        page = _random_page(rng) if rng.random() < 0.9 else rng.choice([None, b""])
        fetches.append(
            (
                source,
                make_url(source),
                _random_timestamp(rng),
                status,
                redirect_url,
                page,
                None,
            )
        )
    # Redirect chains of exactly 30 and 31 hops, a loop, and a redirect to a URL that was never fetched.
    redirects = [
        (f"hop{remaining}", f"hop{remaining - 1}") for remaining in range(1, 32)
    ]
    redirects += [("loop", "loop"), ("dead", "end")]
    fetches += [
        (60, make_url(src), START_TIMES[0], 302, make_url(dst), b"", None)
        for src, dst in redirects
    ]
    fetches.append(
        (60, make_url("hop0"), START_TIMES[0], None, None, None, "timed out")
    )
    rng.shuffle(fetches)

    paths_by_source = dict(
        zip([60, 61, 62, 63, 64], ["hop30", "hop31", "loop", "dead", "never"])
    )
    labels = [None, "unknown", "fire", "Fire"]
    sites = [
        (
            source,
            make_url(paths_by_source.get(source, source)),
            rng.choice(labels),
            rng.choice(labels),
            None,
        )
        for source in [1, 2, 3, 0, -7, *range(10, 20), *paths_by_source]
    ]
    return sites, [(index - 20, *fetch) for index, fetch in enumerate(fetches)]
