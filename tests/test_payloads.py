"""Tests for message payload serialization."""

from clareira.functions.payloads import python_literal
from tests.helpers import evaluate_column_function


def test_python_literal_matches_repr_for_first_300_code_points(spark):
    texts = [
        "",
        *(
            text
            for code_point in range(300)
            for text in (chr(code_point), f"12{chr(code_point)}")
        ),
    ]
    assert evaluate_column_function(spark, python_literal, texts) == list(
        map(repr, texts)
    )
