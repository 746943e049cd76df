import random
from os.path import commonprefix

import pytest

from candlewick.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    in_any_order,
    random_text,
    split_words,
)

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_removed"]


def within_one_edit(a, b):
    pos = len(commonprefix([a, b]))
    return a[pos + 1 :] in (b[pos + 1 :], b[pos:]) or a[pos:] == b[pos + 1 :]


def brute_force(rows, min_chars):
    seen = []
    for doc_id, text in sorted(rows):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            near_duplicates = (
                other
                for other in seen
                if min(len(other), len(line)) >= min_chars
                and within_one_edit(other, line)
            )
            if not split_words(line) or (line not in seen and not any(near_duplicates)):
                retained_lines.append(line)
            if split_words(line):
                seen.append(line)
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def apply_random_edit(rng, line):
    pos = rng.choice([0, len(line) // 2, len(line), rng.randint(0, len(line))])
    return (
        line[:pos] + rng.choice(["", "x", "é", "😀"]) + line[pos + rng.randint(0, 1) :]
    )


@pytest.mark.parametrize("min_chars", [0, 10])
def test_removes_only_lines_within_edit_distance_one(spark, min_chars):
    rng = random.Random(min_chars)
    lines = [random_text(rng, n) for n in (1, 2, 2, 3, 5, 9, 40, 300)] + [
        "a",
        "a" * 30,
        "",
        " ",
    ]
    for _ in range(500):
        lines.append(apply_random_edit(rng, rng.choice(lines)))
    rows = [(i, "\n".join(rng.choices(lines, k=4))) for i in rng.sample(range(999), 90)]
    result = (
        remove_repeated_lines(make_documents_df(spark, rows), min_chars)
        .select(RESULT_COLUMNS)
        .collect()
    )
    assert sorted(result) == list(brute_force(rows, min_chars))


def test_handles_edge_cases_and_long_lines(spark, capsys):
    long_line = random_text(random.Random(1), 400_000)
    twice_edited = f"!{long_line}?"
    rows = [
        (1, long_line),
        (2, f"{long_line[:-9]}{long_line[-8:]}\nstays\n\n{twice_edited}\nstays"),
    ]
    rows += [(None, "stays")]
    result = remove_repeated_lines(make_documents_df(spark, EDGE_CASE_DOCUMENTS + rows))
    expected = [
        (i, t, 0 if t is None else t.count("\n") + 1, 0) for i, t in EDGE_CASE_DOCUMENTS
    ]
    expected += [
        (1, long_line, 1, 0),
        (2, f"stays\n\n{twice_edited}", 5, 2),
        (None, "", 1, 1),
    ]
    actual = result.select(*RESULT_COLUMNS, "row", "lines").collect()
    assert in_any_order(actual) == in_any_order(
        (*row, "theirs", "theirs") for row in expected
    )
    result.explain()
    assert "Arrow" not in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []
