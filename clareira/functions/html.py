"""HTML table extraction. Real-world pages are not valid XML, so parsing runs in Python workers."""

import codecs
import re
import sys
from collections.abc import Iterator
from html import unescape
from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTML elements that have no end tag, and the Unicode whitespace characters.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Most cells contain only text. Matching a run of them as one token makes parsing much faster.
_PLAIN_CELL = "|".join(
    rf"""<{name}(?:\s++[a-z]++="[^"<>]*+")*+>[^<]*+</{name}>\s*+"""
    for name in ("td", "th")
)
_PLAIN_TEXT = re.compile(">([^<]*+)</")

# Matches a run of text and the text-only cells, comment, script, tag or declaration after it.
_TOKEN = re.compile(
    rf"""(?P<text>(?:[^<]++|<(?![a-z/!?]))*+)
        (?: (?P<cells>(?:{_PLAIN_CELL})++)
          | <!--.*?(?:-->|\Z)
          | <(?P<raw>script|style)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
          | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)
            (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>
          | <[^>]*+>?
          | \Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?\s*([\w.:-]+)""", re.ASCII | re.IGNORECASE)
_LONG_CHAR_REF = re.compile("(?<=&#)[0-9]{9,}")

# Limit how much parsed data is buffered in memory. Page size is a poor estimate of table size,
# because unclosed rows and cells repeat all the content that follows them.
_MAX_CHUNK_BYTES = 2**19
_OBJECT_OVERHEAD_BYTES = 64
_TABLE_ARROW_TYPE = pa.list_(pa.list_(pa.string()))


def _unescape(text: str) -> str:
    """Unescape HTML character references, truncating overlong numeric ones.

    Python rejects integers with thousands of digits; eight digits are already out of range.
    """
    if "&#" in text:
        text = _LONG_CHAR_REF.sub(lambda match: match[0].lstrip("0")[:8] or "0", text)
    return unescape(text)


def _parse_attributes(text: str) -> dict[str, str]:
    matches = _ATTRIBUTE.findall(text)
    return {
        name.lower(): _unescape("".join(value)) for name, *value in reversed(matches)
    }


def _node_text(text: str) -> str:
    return _unescape(text).strip(_WHITE_SPACE)


def _extract_plain_cell_texts(cells_html: str) -> list[str]:
    texts = _PLAIN_TEXT.findall(cells_html)
    return [text if text.isdigit() else _node_text(text) for text in texts]


def _find_declared_charset(content: bytes) -> str | None:
    last_charset_offset = content.lower().rfind(b"charset")
    for token in _TOKEN.finditer(content.decode("latin-1")):
        if token.start() > last_charset_offset:
            break
        if (token["name"] or "").lower() == "meta":
            meta = _parse_attributes(token["attributes"])
            content_match = _CHARSET.search(meta.get("content", ""))
            if charset := meta.get("charset") or (content_match and content_match[1]):
                return charset.strip()
    return None


def decode_page(content: bytes) -> str:
    """Decode a page using its meta charset, falling back to UTF-8. Invalid bytes become U+FFFD."""
    try:
        codec = codecs.lookup(_find_declared_charset(content) or "utf-8").name
        # The declaration was readable as ASCII, so ignore incompatible charsets such as UTF-16.
        if b"<meta\\".decode(codec) == "<meta\\":
            return content.decode(codec, "replace")
    except (LookupError, ValueError):
        pass
    return content.decode("utf-8", "replace")


def _has_class(attributes: str, target_classes: list[str]) -> bool:
    classes = re.findall(
        r"\S+", _parse_attributes(attributes).get("class", ""), re.ASCII
    )
    return (
        target_classes[0] in classes
        if len(target_classes) == 1
        else classes == target_classes
    )


def read_table(page: str, table_class: str) -> list[list[str]] | None:
    """Parse the first table with ``table_class`` into rows of cell text; return None if not found.

    Multiple class names must match the whole attribute; a single name may match any class in it.
    Rows and cells of nested tables are included. An unclosed element ends with its parent.
    """
    target_classes = table_class.split()
    stack, open_rows, open_cells = [], [], []
    # Rows are ranges of ``cells`` and cells are ranges of ``nodes``, so nested data is stored once.
    nodes, cells, rows, table_depth = [], [], None, -1

    def close_cell() -> None:
        cell_index, first_node = open_cells.pop()
        cells[cell_index] = "".join(nodes[first_node:])

    for token in _TOKEN.finditer(page):
        text, plain_cells, _, closing, tag, attributes = token.groups()
        if text and open_cells and (text := _node_text(text)):
            nodes.append(text)
        if plain_cells and rows is not None:
            texts = _extract_plain_cell_texts(plain_cells)
            cells.extend(texts)
            if open_cells:
                nodes.extend(texts)
        if not tag:
            continue
        tag = tag.lower()
        if not closing and tag not in _VOID_ELEMENTS:
            if rows is None:
                if tag == "table" and _has_class(attributes, target_classes):
                    rows, table_depth = [], len(stack)
            elif tag in ("td", "th"):
                open_cells.append((len(cells), len(nodes)))
                cells.append("")
            elif tag == "tr":
                open_rows.append([len(cells), None])
                rows.append(open_rows[-1])
            stack.append(tag)
            closing = attributes in ("/", " /")
        if closing and (stack and stack[-1] == tag or tag in stack):
            closed_tag = None
            while closed_tag != tag and len(stack) > table_depth:
                closed_tag = stack.pop()
                if closed_tag in ("td", "th") and open_cells:
                    close_cell()
                elif closed_tag == "tr" and open_rows:
                    open_rows.pop()[1] = len(cells)
            if len(stack) <= table_depth:
                break
    while open_cells:
        close_cell()
    return rows and [cells[start:end] for start, end in rows]


def _estimate_table_bytes(rows: list[list[str]]) -> int:
    """Estimate the memory footprint of a table stored as Python lists."""
    num_objects = 1 + len(rows) + sum(map(len, rows))
    return num_objects * _OBJECT_OVERHEAD_BYTES + sum(
        map(len, chain.from_iterable(rows))
    )


def read_tables(pages: pa.Array, table_class: str) -> Iterator[pa.Array]:
    """Apply :func:`read_table` to each page's bytes, yielding the tables in order in small chunks."""
    tables, chunk_bytes = [], 0
    for page in pages:
        content = page.as_py()
        tables.append(
            read_table(decode_page(content), table_class) if content else None
        )
        chunk_bytes += _estimate_table_bytes(tables[-1] or [])
        if chunk_bytes >= _MAX_CHUNK_BYTES:
            yield pa.array(tables, _TABLE_ARROW_TYPE)
            tables, chunk_bytes = [], 0
    if tables:
        yield pa.array(tables, _TABLE_ARROW_TYPE)


def extract_table_rows(content: Column | str, table_class: str) -> Column:
    """Apply :func:`read_table` to a column of page bytes using an Arrow UDF."""

    @arrow_udf("array<array<string>>")
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield from read_tables(pages, table_class)

    # Mark the UDF nondeterministic to prevent filter pushdown, which would parse every page twice.
    return parse.asNondeterministic()(content)
