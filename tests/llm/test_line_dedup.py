from collections import Counter
from os.path import commonprefix

from clareira.llm.line_dedup import (
    split_line_chunks,
    remove_repeated_chunks,
    find_repeated_runs,
)
from tests.llm.helpers import EDGE_CASE_ROWS, documents, random_text, records


def random_lines(rng, count):
    return [random_text(rng, 8) for _ in range(count)]


def chunks_by_document(spark, rows):
    chunks = {}
    for chunk in sorted(
        records(split_line_chunks(documents(spark, rows))), key=lambda row: row["start"]
    ):
        chunks.setdefault(chunk["doc_id"], []).append(chunk["chunk"])
    return chunks


def reference_dedup_lines(rows):
    """Remove runs of lines that meet the minimum length and repeat an earlier occurrence."""
    occurrences, expected = {}, {}
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        for start, line in enumerate(lines):
            for earlier_lines, earlier_start in occurrences.get(line, []):
                run = commonprefix([lines[start:], earlier_lines[earlier_start:]])
                if len("\n".join(run).encode()) >= 32 and (
                    len(run) > 1 or len(line.split()) > 50
                ):
                    removed_indices.update(range(start, start + len(run)))
            occurrences.setdefault(line, []).append((lines, start))
        expected[doc_id] = (
            "\n".join(x for n, x in enumerate(lines) if n not in removed_indices),
            len(removed_indices),
        )
    return expected


def run_dedup_lines(spark, rows):
    result = records(remove_repeated_chunks(documents(spark, rows)))
    return {row["doc_id"]: (row["text"], row["n_lines_removed"]) for row in result}


def test_chunks_reconstruct_text_and_are_shift_resistant(spark, draw):
    passage = random_lines(draw, 60)
    rows = [
        (shift, "\n".join(random_lines(draw, shift) + passage)) for shift in range(6)
    ]
    chunks = chunks_by_document(spark, rows)
    for doc_id, text in rows:
        assert "\n".join(chunks[doc_id]) == text
        assert all("\n" in chunk for chunk in chunks[doc_id])
        assert chunks[doc_id][-12:] == chunks[0][-12:]


def test_dedup_matches_sequential_reference(spark, draw):
    passages = [random_lines(draw, size) for size in (1, 2, 5, 12, 30)]
    rows = [
        (
            doc_id,
            "\n".join(
                sum(
                    (draw.choice([*passages, random_lines(draw, 3)]) for _ in range(3)),
                    [],
                )
            ),
        )
        for doc_id in range(120)
    ]
    rows.append((120, "\n".join(random_lines(draw, 20_000) + passages[-1])))
    expected = {
        doc_id: text for doc_id, (text, _) in reference_dedup_lines(rows).items()
    }
    result = records(remove_repeated_chunks(documents(spark, rows)))
    assert {row["doc_id"]: row["text"] for row in result} == expected
    removed_counts = {row["doc_id"]: row["n_lines_removed"] for row in result}
    for doc_id, text in rows:
        assert removed_counts[doc_id] == len(text.splitlines()) - len(
            expected[doc_id].splitlines()
        )
    assert removed_counts[120] == 30


def test_removes_entire_duplicate_passage_when_surrounding_lines_differ(spark, draw):
    passages = [
        [random_text(draw, 50 // size + 1) for _ in range(size)]
        for size in [*range(1, 7)] * 10
    ]
    passages += [
        [random_text(draw, 1) for _ in range(60)],
        ["{", "", random_text(draw, 60), "", "}", "}"],
    ]
    rows, expected = [], {}
    for copy_index in range(2):
        for passage in passages:
            doc_id = len(rows)
            before = random_lines(draw, draw.randint(1, 4))
            after = random_lines(draw, 2)
            rows.append((doc_id, "\n".join(before + passage + after)))
            deduplicated = ("\n".join(before + after), len(passage))
            expected[doc_id] = deduplicated if copy_index else (rows[-1][1], 0)
    assert run_dedup_lines(spark, rows) == expected


def test_chunks_cover_passage_interior_and_windows_cover_only_boundaries(spark, draw):
    passage = random_lines(draw, 200)
    rows = [
        (n, "\n".join(random_lines(draw, 3 + n) + passage + random_lines(draw, 3)))
        for n in range(2)
    ]
    removed_runs = {True: set(), False: set()}
    for run in records(find_repeated_runs(documents(spark, rows))):
        removed_runs[run["is_chunk"]].add(
            frozenset(range(run["start"] - 4, run["end"] - 4))
        )
    chunk_lines, window_lines = (
        frozenset().union(*runs) for runs in removed_runs.values()
    )
    assert chunk_lines >= set(range(8, 192)) and chunk_lines | window_lines == set(
        range(200)
    )
    assert not any(
        window <= chunk
        for window in removed_runs[False]
        for chunk in removed_runs[True]
    )


def test_short_blank_and_overlapping_runs_match_reference(spark, draw):
    line_pool = [
        "",
        "}",
        "é" * 7,
        "a" * 15,
        "b" * 16,
        *(random_text(draw, size) for size in (3, 9, 50, 51)),
    ]
    rows = [
        (n, "\n".join(draw.choices(line_pool, k=draw.randint(1, 12))))
        for n in range(150)
    ]
    rows += [(150, "\n" * 80), (151, "\n".join(["the same line, over and over"] * 9))]
    assert run_dedup_lines(spark, rows) == reference_dedup_lines(rows)


def test_hash_collisions_do_not_remove_lines(spark, draw, monkeypatch):
    monkeypatch.setattr(
        "clareira.llm.line_dedup._fingerprint", lambda chunk: chunk.isNull()
    )
    rows = [(doc_id, "\n".join(random_lines(draw, 9))) for doc_id in range(5)]
    assert (
        remove_repeated_chunks(documents(spark, rows))
        .filter("n_lines_removed > 0")
        .isEmpty()
    )


def test_handles_edge_case_rows_and_conflicting_column_names(spark, draw):
    text = "\n".join(random_lines(draw, 7))
    short_text = "}\n}"
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (3, short_text),
        (4, short_text),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows, "key", "ranges", "a.b", "a`b", "n_lines_removed")
    result = records(remove_repeated_chunks(docs_df))
    expected = [(doc_id, "" if doc_id == 2 else content) for doc_id, content in rows]
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(expected)
    assert {(row["key"], row["ranges"], row["a.b"]) for row in result} == {
        ("key", "ranges", "a.b")
    }
    assert sum(row["n_lines_removed"] for row in result) == 7
