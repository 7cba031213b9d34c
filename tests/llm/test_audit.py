"""The filter audit against filters that really run one after the other, on small rows with odd ones among them."""

import re
from itertools import permutations

from metricwatch.llm import audit

SCHEMA = "doc_id long, text string, source string, part string, n int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _fails(rows):
    """The letters of the filters that each row fails."""
    found = []
    for id, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        capitals = len(re.findall("[A-Z]", text))
        copy = id is not None and any(i is not None and i < id and (t or "") == text for i, t, *_ in rows)
        hits = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * len(text),
                bool(re.search("[#$%&*|]", text)), copy)
        found.append({name for name, hit in zip("ABCDE", hits) if hit})
    return found


def _plain(rows, good, toxic):
    """Every order run step by step."""
    fails, result, shapley = _fails(rows), {}, {}
    for part in {r[2] or "" for r in rows}:
        mine = [k for k, r in enumerate(rows) if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [k for k in left if name in fails[k]]
                left = [k for k in left if name not in fails[k]]
                result[part, order, step] = (
                    len(left), len(gone), sum(name in fails[k] for k in mine) - len(gone),
                    sum(fails[k] == {name} for k in mine),
                    sum(rows[k][0] in good for k in gone), sum(rows[k][0] in toxic for k in gone),
                )
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    return {(p, o, s): (*v, shapley[p, o[s - 1]]) for (p, o, s), v in result.items()}


def _rows():
    """Made-up documents that fail all kinds of filters together, with copies, repeated rows and missing values."""
    long = " ".join(f"w{k}" for k in range(250))
    texts = [long, long, long + " $", "short", "short", None, "", "ONE TWO", "a b " * 150, "a B " * 150, "A | b " * 150,
             long.upper(), long + "é", "x\x0by z " * 300, long, "# " + long, "# " + long]
    rows = [(k, t, ["s1", None, "", "s2"][k % 4], "p", 1) for k, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, "short", "s1", "p", 1), (None, long, "s2", "p", 1), (4, long + " x", "s1", "p", 1)]


def test_every_order_equals_running_the_filters(spark):
    rows = _rows()
    labels = [(k, k % 3 == 0, k % 4 == 1) for k in range(15)] + [(3, True, False), (None, True, True), (99, True, True)]
    df = spark.createDataFrame([(i, int(g), int(t)) for i, g, t in labels], "doc_id long, quality int, toxic int")
    got = audit.audit(spark.createDataFrame(rows, SCHEMA).repartition(4), df).collect()
    good, toxic = ({i for i, *hit in labels if i is not None and hit[k]} for k in (0, 1))
    expected = _plain(rows, good, toxic)
    assert len(got) == len(expected)
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == expected


def test_no_documents_and_no_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit.audit(spark.createDataFrame([], SCHEMA), labels).count() == 0
    clean = [(1, " ".join(f"w{k}" for k in range(300)), "s", "p", 1)]
    got = audit.audit(spark.createDataFrame(clean, SCHEMA), labels).collect()
    assert len(got) == 600 and all(tuple(r[3:]) == (1, 0, 0, 0, 0, 0, 0) for r in got)
