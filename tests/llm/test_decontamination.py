import hashlib
import re
from collections import Counter

import pytest

from clareira.llm import queries
from clareira.llm.decontamination import drop_contaminated, find_benchmark_passages
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    random_text,
    records,
)


def words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def overlap_by_brute_force(text, items):
    doc_words = words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        size = min(10, len(words(item)))
        ngrams = {
            words(item)[n : n + size] for n in range(len(words(item)) - size + 1)
        } - {()}
        for start in range(len(doc_words)):
            if doc_words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(str(item_id))
    digest = hashlib.sha256(",".join(sorted(matched_item_ids)).encode()).hexdigest()
    return (
        len(doc_words),
        len(matched_positions),
        len(matched_item_ids),
        digest,
        bool(matched_positions),
    )


def make_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("broadcast", [True, False])
def test_overlap_report_matches_brute_force(
    spark, draw, tmp_path, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr("clareira.llm.positional_index._MOST_BROADCAST_ROWS", 0)
    long_item = random_text(draw, 30)
    other_item = random_text(draw, 14)
    small_vocab_items = [" ".join(draw.choices("abc", k=size)) for size in (6, 11, 12)]
    items = [
        (10, long_item),
        (9, other_item),
        (9, other_item),
        (100, long_item),
        (3, "Élan Vital"),
        (4, "solitary"),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (7, "zz " * 12),
        *enumerate(small_vocab_items, start=20),
    ]
    rows = [
        (
            1,
            f"{random_text(draw, 5)} {long_item.upper().replace('É', 'é').replace(' ', ', ')} x {other_item}",
        ),
        (2, " ".join(long_item.split()[3:12])),
        (3, "élan vital"),
        (4, "ÉLAN_vital, solitary."),
        (5, "zz " * 3000),
        (6, f"{random_text(draw, 50_000)} {other_item}"),
        *[(doc_id, " ".join(draw.choices("abc", k=400))) for doc_id in range(10, 40)],
        *EDGE_CASE_ROWS,
        (9005, other_item),
        (None, long_item),
    ]
    documents(spark, rows, "matches", "doc").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_benchmark_df(spark, items).write.parquet(f"{tmp_path}/benchmark.parquet")
    report_df = queries.benchmark_overlap(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(report_df))
    actual = Counter(tuple(row.values())[:6] for row in records(report_df))
    assert actual == Counter(
        (doc_id, *overlap_by_brute_force(text, items)) for doc_id, text in rows
    )


def test_proximity_matching_allows_gaps_within_slop(spark):
    rows = [
        (1, "so a b c d e so"),
        (2, "so a b x c d e"),
        (3, "a x b c d x e"),
        (4, "a x b x c x d e"),
        (5, "a c b d e"),
    ]
    docs_df = documents(spark, rows, "candidates", "position")
    result = records(
        find_benchmark_passages(
            docs_df, make_benchmark_df(spark, [(8, "a b c d e")]), slop=2
        )
    )

    def flatten_matches(matches):
        return [
            (*span.values(), *match["tags"])
            for match in matches
            for span in match["spans"]
        ]

    assert {row["doc_id"]: flatten_matches(row["matches"]) for row in result} == {
        1: [(1, 6, 0, 8)],
        2: [(1, 7, 1, 8)],
        3: [(0, 7, 2, 8)],
        4: [],
        5: [],
    }
    assert {row["candidates"] for row in result} == {"candidates"}


def test_long_repetitive_document_matches_ngram_shared_by_many_items(spark, tmp_path):
    documents(spark, [(1, "z " * 200_000 + "end")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    items = [(item_id, "z " * 10) for item_id in range(1_000)]
    make_benchmark_df(spark, items).write.parquet(f"{tmp_path}/benchmark.parquet")
    report_df = queries.benchmark_overlap(spark, str(tmp_path))
    assert report_df.select("n_words", "n_hit", "n_items").collect() == [
        (200_001, 200_000, 1_000)
    ]


def test_empty_benchmark_drops_nothing(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS, "matches", "row")
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, []))
    assert clean_df.columns == docs_df.columns and clean_df.count() == len(
        EDGE_CASE_ROWS
    )
