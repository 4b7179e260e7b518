"""Lines that many documents have, compared with a count over all documents at once."""

import random

from ledgerflow.llm import common_lines
from ledgerflow.llm.common_lines import LineRuns, drop_common_lines

BLANK = " \t\n\x0b\x0c\r"


def _by_hand(rows, documents):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANK))

    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(("text", text) if i is None else i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or len(holders[key(line)]) < documents]
        out.append((str(i), len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def _found(df):
    return sorted((str(r.doc_id), r.n_lines, r.n_dropped, r.kept_text) for r in df.collect())


def test_equals_a_count_over_all_documents(documents):
    rnd = random.Random(5)
    lines = ["", " ", " ", "Ünd", "ünd", *[f"Line {i}" for i in range(60)]]
    rows = [(i, None if i == 7 else "\n".join(
        rnd.choice(["", " ", "\t\r"]) + rnd.choice([str.upper, str.lower, str])(rnd.choice(lines)) + rnd.choice(["", "\x0b"])
        for _ in range(rnd.randint(0, 12)))) for i in range(120)]
    # Rows that repeat an id or have none, and a very long text.
    rows += [rows[3], rows[3], (3, "Line 5\nonly here"), (None, "Line 6"), (None, "Line 6"), (None, None)]
    rows += [(500, "\n".join(f"Line {i % 70}" for i in range(50_000)))]
    assert _found(drop_common_lines(documents(rows), documents=15, batches=3)) == _by_hand(rows, 15)


def test_runs_add_up_over_levels(spark, monkeypatch):
    runs = LineRuns(spark, documents=6, fanout=2, buckets=2)
    for batch in range(7):
        # Line k is in every batch from k on; line 100 is common at once.
        runs.add(spark.createDataFrame([*[(k, 1) for k in range(batch + 1)], (100, 9)], "line bigint, n bigint"))
    assert [len(level) for level in runs.levels] == [1, 1, 1]
    assert sorted(r.line for r in runs.common().collect()) == [0, 1, 100]


def test_no_documents_and_clashing_names(spark, documents):
    assert drop_common_lines(documents([])).count() == 0
    docs = spark.createDataFrame([(i, "Menu\nx", "kept") for i in range(10)], "doc_id int, text string, common string")
    row = drop_common_lines(docs.selectExpr("*", "1 as owner", "2 as line", "3 as batch")).first()
    assert (row.common, row.owner, row.line, row.kept_text) == ("kept", 1, 2, "")
    assert common_lines.line_keys("") == [0]
