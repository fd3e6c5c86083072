"""Pure-Python reference implementations of the HTML page, CSV and message payload jobs."""

import ast
import csv
import io
import json
import math
import re
import unicodedata
from collections import defaultdict
from html.parser import HTMLParser
from operator import itemgetter
from statistics import fmean

from clareira import AMAZON
from tests.helpers import read_records

COLUMNS = list(AMAZON.columns)
STATES = list(AMAZON.states)
FIELDS = list(AMAZON.record_fields)


def clean(cell):
    return None if cell is None else re.sub("[^0-9-]", "", cell)


def number(cell):
    digits = clean(cell) or ""
    is_int32 = re.fullmatch("-?[0-9]+", digits) and -(2**31) <= int(digits) < 2**31
    return int(digits) if is_int32 else None


def by_position(fields):
    return [cell or None for cell in (fields + [None] * len(COLUMNS))[: len(COLUMNS)]]


def parse_csv(text):
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


class HtmlTreeParser(HTMLParser):
    """Parse an HTML page into nested (name, attributes, children) tuples."""

    def __init__(self, page):
        super().__init__()
        self.root = ("", {}, [])
        self.open, self.in_text = [self.root], False
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        element, self.in_text = (tag, dict(attrs), []), False
        self.open[-1][2].append(element)
        if tag not in ("br", "img", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        self.in_text = False
        depths = [depth for depth, element in enumerate(self.open) if element[0] == tag]
        if depths:
            del self.open[depths[-1] :]

    def handle_comment(self, data):
        self.in_text = False

    def handle_data(self, data):
        name, _, children = self.open[-1]
        if name not in ("script", "style"):
            children.append(children.pop() + data if self.in_text else data)
            self.in_text = True


def iter_descendants(element, *names):
    for child in element[2]:
        if isinstance(child, tuple):
            yield from [child] if child[0] in names else []
            yield from iter_descendants(child, *names)


def extract_text(element):
    return "".join(
        node.strip() if isinstance(node, str) else extract_text(node)
        for node in element[2]
    )


def parse_page(content):
    metas = iter_descendants(HtmlTreeParser(content.decode("latin-1")).root, "meta")
    is_latin1 = any("iso-8859-1" in str(meta[1]).lower() for meta in metas)
    return HtmlTreeParser(
        content.decode("latin-1" if is_latin1 else "utf-8", "replace")
    ).root


def find_target_table(content):
    for table in iter_descendants(parse_page(content or b""), "table"):
        if (table[1].get("class") or "").split() == ["plain", "mceItemTable"]:
            rows = iter_descendants(table, "tr")
            return [
                [extract_text(cell) for cell in iter_descendants(row, "td", "th")]
                for row in rows
            ]
    return None


def fetches(folder):
    """Return page fetches ordered by fetch time, each with its parsed ``table``."""
    rows = sorted(
        read_records(folder, "page_fetches"), key=itemgetter("fetched_at", "fetch_id")
    )
    for fetch in rows:
        fetch["table"] = (
            find_target_table(fetch["page_bytes"]) if fetch["status"] == 200 else None
        )
    return rows


def files(folder):
    """Return CSV files ordered by landing time, each with its ``header`` and data ``records``."""
    csv_files = sorted(
        read_records(folder, "csv_files"), key=itemgetter("landed_at", "file_id")
    )
    parsed = [(file, parse_csv(file["csv_text"])) for file in csv_files]
    return [
        {**f, "header": next(iter(rows), None), "records": rows[1:]}
        for f, rows in parsed
    ]


def data_rows(table):
    return [by_position(cells) for cells in table[1:] if cells]


def classify_pages(folder):
    for fetch in fetches(folder):
        table = fetch["table"]
        outcome = (
            "http_error"
            if fetch["status"] != 200
            else "no_table" if table is None else "ok"
        )
        row_count = None if table is None else max(len(table) - 1, 0)
        yield fetch["fetch_id"], fetch["source_id"], outcome, row_count


def extract_html_table(folder):
    for fetch in fetches(folder):
        for row_no, cells in enumerate(fetch["table"] or []):
            yield fetch["fetch_id"], fetch["source_id"], row_no, cells


def skip_header_rows(folder):
    rows = extract_html_table(folder)
    return [
        (fetch_id, row_no, cells) for fetch_id, _, row_no, cells in rows if row_no > 0
    ]


def name_cells(folder):
    return [
        (*row_key, *by_position(cells)) for *row_key, cells in skip_header_rows(folder)
    ]


def cell_text(folder):
    rows = extract_html_table(folder)
    return [
        (fetch_id, row_no, *cell)
        for fetch_id, _, row_no, cells in rows
        for cell in enumerate(cells)
    ]


def page_header_changes(folder):
    headers = {}
    for fetch in (fetch for fetch in fetches(folder) if fetch["table"] is not None):
        new = fetch["table"][0] if fetch["table"] else []
        old, headers[fetch["source_id"]] = headers.get(fetch["source_id"], new), new
        if old != new:
            same_size_change = "reordered" if sorted(old) == sorted(new) else "renamed"
            change_type = same_size_change if len(old) == len(new) else "resized"
            yield fetch["source_id"], fetch["fetched_at"], fetch[
                "fetch_id"
            ], change_type, old, new


def scrape_to_csv(folder):
    latest_tables = {
        f["source_id"]: f["table"] for f in fetches(folder) if f["table"] is not None
    }
    for source, table in latest_tables.items():
        for row_no, cells in enumerate(data_rows(table), start=1):
            yield source, row_no, *cells


def scrape_and_publish(folder):
    last_successful, runs = {}, {}
    for fetch in fetches(folder):
        if fetch["table"] is not None:
            last_successful[fetch["source_id"]] = fetch
        runs[fetch["source_id"], fetch["fetched_at"].date()] = last_successful.get(
            fetch["source_id"]
        )
    for (source, day), latest in runs.items():
        values = (
            [cell for row in data_rows(latest["table"]) for cell in row[1:10]]
            if latest
            else []
        )
        is_stale = latest and latest["fetched_at"].date() < day
        yield source, day, latest and latest["fetch_id"], is_stale, len(
            values
        ), values.count(None)


def daily_chain_to_store(folder):
    stored = (list(row.values()) for row in read_records(folder, "stored_rows"))
    table = {(row[0], row[1]): (*row[2:], None, 0) for row in stored}
    page_tables = {fetch["fetch_id"]: fetch["table"] for fetch in fetches(folder)}
    for source, day, fetch_id, *_ in scrape_and_publish(folder):
        for period, *cells in (
            map(clean, row) for row in data_rows(page_tables.get(fetch_id, []))
        ):
            if period:
                count = table.get((source, period), [0])[-1]
                table[source, period] = (*cells, day, count + 9)
    return [(*key, *row) for key, row in table.items()]


def trace_page_to_store(folder):
    def iter_yearly_values(source, rows):
        for period, *cells in rows:
            if re.fullmatch("[0-9]{4}", clean(period) or ""):
                for state, cell in zip(STATES, cells):
                    yield (source, int(clean(period)), state), number(cell)

    scraped = {}
    landed = {}
    published = {}
    stored = {}
    for source, _, *cells in scrape_to_csv(folder):
        scraped.update(iter_yearly_values(source, [cells]))
    for file in get_latest_files(folder):
        landed.update(
            iter_yearly_values(file["source_id"], map(by_position, file["records"]))
        )
    for _, message in sorted(read_topic_log(folder).items()):
        period, state, value, _ = parse_payload_strict(message["msg_value"]) or [""] * 4
        if re.fullmatch("[0-9]{4}", clean(period)):
            published[message["source_id"], int(clean(period)), state] = number(value)
    for source, *cells in (row.values() for row in read_records(folder, "stored_rows")):
        if clean(cells[0]) == cells[0]:
            stored.update(iter_yearly_values(source, [cells]))
    for key, value in scraped.items():
        downstream = {
            "file": landed.get(key),
            "topic": published.get(key),
            "store": stored.get(key),
        }
        mismatch_stage = next(
            (stage for stage, actual in downstream.items() if actual != value), None
        )
        yield *key, value, *downstream.values(), mismatch_stage


def publish_and_report_any_layout(folder):
    for file in files(folder):
        header, records = file["header"] or [], file["records"]
        period_cols = [name for name in header if name in ("ano", "ANO")]
        total_cols = [
            name for name in header if name in ("area_total", "AREA_TOTAL", "soma")
        ]
        if not records or len(period_cols) != 1 or len(total_cols) != 1:
            continue
        col_indices = {name: index for index, name in enumerate(header)}
        *body, footer = [
            {
                name: (record[index:] or [""])[0] or None
                for name, index in col_indices.items()
            }
            for record in records
        ]
        sums = defaultdict(int)
        for row in (row for row in body if row[period_cols[0]] is not None):
            sums[clean(row[period_cols[0]])] += number(row[total_cols[0]]) or 0
        tags = {
            max(sums.values(), default=0): "max",
            min(sums.values(), default=0): "min",
        }
        lines = [
            ("period", key, sums[key], tags.get(sums[key], "within"))
            for key in sorted(sums)
        ]
        for name in sorted(col_indices.keys() - period_cols, key=col_indices.get):
            change = number(footer[name])
            tag = (
                None if change is None else "decrease" if change < 0 else "no_decrease"
            )
            lines.append(("variation", name, change, tag))
        for name in sorted(col_indices.keys() - {*period_cols, *total_cols}):
            values = [
                number(row[name]) for row in body if number(row[name]) is not None
            ]
            lines.append(("state", name, sum(values) if values else None, None))
        for line_no, line in enumerate(lines, start=1):
            yield file["file_id"], file["source_id"], line_no, *line


def stream_scrape_to_store(folder):
    table = {}
    for fetch in fetches(folder):
        for period, *cells in (
            map(clean, row) for row in data_rows(fetch["table"] or [])
        ):
            if period:
                table[fetch["source_id"], period] = (*cells, fetch["fetch_id"])
    return [(*key, *row) for key, row in table.items()]


def read_csv_fixed(folder):
    for file in files(folder):
        for row_no, record in enumerate(file["records"], start=1):
            is_footer = row_no == len(file["records"])
            yield file["file_id"], file["source_id"], row_no, is_footer, *by_position(
                record
            )


def iter_named_records(file):
    for row_no, record in enumerate(file["records"], start=1):
        padded = record + [None] * len(file["header"])
        yield (file["file_id"], file["source_id"], row_no), dict(
            zip(file["header"], padded)
        )


def read_csv_by_header(folder):
    for file in files(folder):
        for row_key, record in iter_named_records(file):
            yield *row_key, *[record.get(name) or None for name in COLUMNS]


def iter_file_messages(file):
    for row_key, record in iter_named_records(file):
        if {"ano", "area_total"} <= record.keys():
            for state in record.keys() - {"ano", "area_total"}:
                yield *row_key, state, record["ano"], record[state], record[
                    "area_total"
                ]


def stream_publish(folder):
    return [message for file in files(folder) for message in iter_file_messages(file)]


def expected_version_messages(folder):
    """Yield the messages published for each new version of a source's file, without offsets."""
    current = {}
    for file in files(folder):
        text, version = current.get(file["source_id"], (None, 0))
        if file["csv_text"] != text:
            current[file["source_id"]] = file["csv_text"], version + 1
            for file_id, source, *rest in iter_file_messages(file):
                yield source, version + 1, file_id, *rest


def csv_to_messages(folder):
    for *row_key, state, period, value, total in stream_publish(folder):
        yield *row_key, "dados", state, str(
            dict(zip(FIELDS, [period, state, value, total]))
        )


def check_csv_files(folder):
    for file in files(folder):
        header, widths = file["header"] or [], [
            len(record) for record in file["records"]
        ]
        mismatch_type = (
            "reordered" if sorted(header) == sorted(COLUMNS) else "different"
        )
        yield (
            file["file_id"],
            file["source_id"],
            "empty" if not header else "ok" if header == COLUMNS else mismatch_type,
            ",".join(name for name in COLUMNS if name not in header),
            sum(name not in COLUMNS for name in header),
            len(widths),
            sum(width < len(header) for width in widths),
            sum(width > len(header) for width in widths),
        )


def skip_unchanged_files(folder):
    previous = {}
    for file in files(folder):
        source = file["source_id"]
        content = (file["header"], file["records"])
        status = "first" if source not in previous else "changed"
        if status == "changed" and previous[source][0] == content:
            status = "unchanged"
        else:
            previous[source] = (content, file["file_id"])
        yield file["file_id"], source, status, previous[source][1]


def loaded(folder, csv_files):
    stored = [tuple(row.values()) for row in read_records(folder, "stored_rows")]
    table = {row[:2]: row for row in stored}
    for file in csv_files:
        for cells in (
            list(map(clean, by_position(record))) for record in file["records"]
        ):
            if cells[0]:
                table[file["source_id"], cells[0]] = (file["source_id"], *cells)
    return list(table.values())


def get_latest_files(folder):
    return list({file["source_id"]: file for file in files(folder)}.values())


def load_csv_to_store(folder):
    return loaded(folder, files(folder))


def load_and_report(folder):
    for file in (file for file in get_latest_files(folder) if file["records"]):
        source = file["source_id"]
        *body, footer = map(by_position, file["records"])
        totals = defaultdict(int)
        for row in (row for row in body if row[0] is not None):
            totals[clean(row[0])] += number(row[-1]) or 0
        for period, total in totals.items():
            tags = {max(totals.values()): "max", min(totals.values()): "min"}
            yield source, "period", period, total, tags.get(total, "within")
        for index, state in enumerate(STATES, start=1):
            values = [
                number(row[index]) for row in body if number(row[index]) is not None
            ]
            yield source, "state", state, sum(values) if values else None, None
        for measure, change in zip(COLUMNS[1:], map(number, footer[1:])):
            tag = (
                None if change is None else "decrease" if change < 0 else "no_decrease"
            )
            yield source, "variation", measure, change, tag


def get_yearly_series(folder):
    series = defaultdict(dict)
    for row in read_records(folder, "stored_rows"):
        if len(row["ano"]) == 4 and row["ano"].isdigit():
            series[row["source_id"]][int(row["ano"])] = [
                number(row[m]) for m in AMAZON.measures
            ]
    return series


def level_shifts(folder):
    def sum_of_squares(values):
        mean = fmean(values)
        return sum((value - mean) ** 2 for value in values)

    for source, rows in get_yearly_series(folder).items():
        for index, measure in enumerate(AMAZON.measures):
            cells = {year: rows[year][index] for year in sorted(rows)}
            years = [
                year for year, cell in cells.items() if cell is not None and cell >= 0
            ]
            logs = [math.log1p(cells[year]) for year in years]
            candidates = []
            for split in range(3, len(logs) - 2) if len(set(logs)) > 1 else []:
                segments = logs[:split], logs[split:]
                r_squared = round(
                    1 - sum(map(sum_of_squares, segments)) / sum_of_squares(logs), 9
                )
                candidates.append(
                    (r_squared, years[split], *[math.expm1(fmean(s)) for s in segments])
                )
            if candidates:
                yield source, measure, *max(candidates)


def parse_intended_number(cell):
    text = "".join(str(unicodedata.decimal(char, char)) for char in cell).replace(
        "\u2212", "-"
    )
    match = re.match(r"[^0-9-]*(-?)([0-9].*)", text, re.DOTALL)
    if not match:
        return None
    digits, *rest = re.findall(r"[0-9]+|[^0-9]+", match[2])
    may_be_grouped = len(digits) <= 3 and not digits.startswith("0")
    while (
        may_be_grouped
        and rest[1:]
        and rest[0] in tuple(".,\xa0 ")
        and len(rest[1]) == 3
    ):
        digits, rest = digits + rest[1], rest[2:]
    if rest[1:] and rest[0] in (".", ","):
        digits, rest = f"{digits}.{rest[1]}", rest[2:]
    return None if rest[1:] and rest[0] == "-" else float(match[1] + digits)


def misread_cells(folder):
    snapshots = defaultdict(dict)
    for row in read_records(folder, "staged_rows"):
        snapshots[row["source_id"], row["scraped_at"]][row["row_no"]] = row
    for snapshot, rows in snapshots.items():
        for row_no in sorted(rows)[:-1]:
            for measure in COLUMNS[1:]:
                cell = rows[row_no][measure] or ""
                if parse_intended_number(cell) not in (None, number(cell)):
                    yield *snapshot, row_no, measure, cell, number(
                        cell
                    ), parse_intended_number(cell)


def read_topic_log(folder):
    log = read_records(folder, "topic_messages")
    return {
        message["msg_offset"]: message for message in log if message["topic"] == "dados"
    }


def parse_payload_strict(payload):
    pattern = r"\{" + ", ".join(rf"'{name}': '([^'\\]*)'" for name in FIELDS) + r"\}"
    try:
        match = re.fullmatch(pattern, (payload or b"").decode())
    except UnicodeDecodeError:
        return None
    return match and match.groups()


def misrouted_messages(folder):
    groups = defaultdict(list)
    for offset, message in read_topic_log(folder).items():
        fields = parse_payload_strict(message["msg_value"])
        key = message["msg_key"]
        if fields and key != fields[1].encode():
            decoded_key = None if key is None else key.decode(errors="replace")
            groups[message["source_id"], fields[1], decoded_key].append(offset)
    return [
        (*group, len(offsets), min(offsets), max(offsets))
        for group, offsets in groups.items()
    ]


def format_record(folder):
    for row in read_records(folder, "stored_rows"):
        for state in STATES:
            record = dict(
                zip(FIELDS, [row["ano"], state, row[state], row["area_total"]])
            )
            yield row["source_id"], row["ano"], state, str(record)


def encode_message(folder):
    return [
        (*row[:2], row[2].encode(), row[3].encode()) for row in format_record(folder)
    ]


def publish_messages(folder):
    return [(*row[:2], "dados", *row[2:]) for row in format_record(folder)]


def parse_payload_lenient(payload):
    for parse in (json.loads, ast.literal_eval):
        try:
            record = parse((payload or b"").decode())
        except (ValueError, SyntaxError):
            continue
        if not isinstance(record, dict) or sorted(record) != sorted(FIELDS):
            return None
        if all(type(value) in (str, int, type(None)) for value in record.values()):
            return [
                None if record[name] is None else str(record[name]) for name in FIELDS
            ]
    return None


def infer_payload_schema(payload):
    type_names = {str: "string", int: "integer", type(None): "null"}
    try:
        text = (payload or b"").decode().strip()
        try:
            pairs = json.loads(text, object_pairs_hook=tuple)
        except ValueError:
            tree = ast.parse(text, mode="eval").body
            pairs = tuple(
                zip(
                    *(
                        map(ast.literal_eval, nodes)
                        for nodes in (tree.keys, tree.values)
                    )
                )
            )
        if isinstance(pairs, tuple) and len(dict(pairs)) == len(pairs):
            return ",".join(
                f"{name}:{type_names[type(value)]}" for name, value in sorted(pairs)
            )
    except (ValueError, SyntaxError, AttributeError, KeyError):
        pass
    return None


def register_payload_schemas(folder):
    log = {
        (msg["msg_offset"], msg["topic"]): msg
        for msg in read_records(folder, "topic_messages")
    }
    groups = defaultdict(list)
    versions = defaultdict(int)
    for (_, topic), message in sorted(log.items()):
        groups[topic, infer_payload_schema(message["msg_value"])].append(message)
    for (topic, schema), messages in groups.items():
        versions[topic] += schema is not None
        is_compatible = {f"{name}:string" for name in FIELDS} <= set(
            (schema or "").split(",")
        )
        offset_range = messages[0]["msg_offset"], messages[-1]["msg_offset"]
        source_count = len({message["source_id"] for message in messages})
        version = None if schema is None else versions[topic]
        yield topic, schema, version, *offset_range, len(
            messages
        ), source_count, is_compatible


def recover_corrupt_messages(folder):
    for offset, message in read_topic_log(folder).items():
        if not parse_payload_strict(message["msg_value"]):
            fields = parse_payload_lenient(message["msg_value"])
            yield offset, message["source_id"], bool(fields), *(fields or [None] * 4)
