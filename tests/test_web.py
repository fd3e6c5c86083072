"""Tests for HTML table parsing and page decoding. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clareira.functions.html import decode_page, read_table
from tests import brute_force

TABLE_CLASS = "plain mceItemTable"
TABLE = f'<table class="{TABLE_CLASS}">'


@pytest.mark.parametrize(
    ("page", "rows"),
    [
        (
            f"{TABLE}<tr><td> 1 <b>2</b></td><th>&nbsp;a&amp;b</th></tr></table>",
            [["12", "a&b"]],
        ),
        (
            f"{TABLE}<tr><td>1</td></tr></table>{TABLE}<tr><td>2</td></tr></table>",
            [["1"]],
        ),
        (
            f"{TABLE}<tr><td>1<table><tr><td>2</td></tr></table></td></tr>",
            [["12", "2"], ["2"]],
        ),
        (f"<div>{TABLE}<tr><td>1</div><tr><td>outside</td></tr>", [["1"]]),
        (f"{TABLE}<tr></tr><tr><td>1<br>2<!-- 3 --><script>4</script>", [[], ["12"]]),
        (
            f'{TABLE}<tr><td a="b"> 1&lt;</td>\n<th>2</td>3</th><td></td>',
            [["1<", "23", ""]],
        ),
        (f"{TABLE}</table>", []),
        pytest.param(
            f'<table a="&#{"9" * 5000};">{TABLE}<tr><td>&#{"9" * 5000};<b>&#{"0" * 5000}65;',
            [["\N{REPLACEMENT CHARACTER}A"]],
            id="overlong-entities",
        ),
        ("<TABLE CLASS=' plain\n mceItemTable'><TR><TD>1", [["1"]]),
        ('<table class="mceItemTable plain"><tr><td>1', None),
        (f'<table class="{TABLE_CLASS} wide"><tr><td>1', None),
        (f"<!-- {TABLE} --><script>'{TABLE}'</script>", None),
    ],
)
def test_reads_first_table_with_matching_class(page, rows):
    assert read_table(page, TABLE_CLASS) == rows


MARKUP_FRAGMENTS = [
    *(
        "<tr>",
        "</tr>",
        "<td>",
        "</td>",
        "<th>",
        "</th>",
        '<TD class="n">',
        "<td/>",
        "<td>5</td>",
    ),
    *("<table>", "</table>", "<div>", "</div>", "<b>", "</b>", "<br>", "<!-- c -->"),
    *(" 1 ", "x", "\n", "&nbsp;"),
]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=25))
def test_matches_reference_tree_parser_on_arbitrary_markup(fragments):
    page = f"<div>{TABLE}{''.join(fragments)}"
    assert read_table(page, TABLE_CLASS) == brute_force.find_target_table(page.encode())


def test_single_class_matches_table_with_multiple_classes():
    assert read_table(f"{TABLE}<tr><td>1", "plain") == [["1"]]


@pytest.mark.parametrize(
    ("meta", "encoding", "text"),
    [
        ("<meta charset=ISO-8859-1>", "latin-1", "Pará"),
        ('<meta content="text/html; charset=iso-8859-1">', "latin-1", "Pará"),
        ('<meta charset="no-such-charset">', "utf-8", "Pará"),
        ('<meta charset="utf-16">', "utf-8", "Pará"),
        ("", "latin-1", "Par\N{REPLACEMENT CHARACTER}"),
    ],
)
def test_decodes_page_using_meta_charset(meta, encoding, text):
    assert decode_page(f"{meta}Pará".encode(encoding)) == meta + text
