"""Near-copies of lines against a comparison of all pairs."""

import random

from emporia.llm import line_dedup
from emporia.llm.line_dedup import PADDING, find_repeated_lines, line_groups, remove_repeated_lines


def runs(line):
    data = line.encode() + b"\0\0\0\0"
    return {data[i : i + 5] for i in range(len(data) - 4)}


def expected(texts):
    lines = [(doc, number, line.strip(" ")) for doc, text in texts for number, line in enumerate((text or "").split("\n")) if line.strip(" ")]
    distinct = sorted({line for _, _, line in lines})
    sets, group = [runs(line) for line in distinct], list(range(len(distinct)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    of, seen, out = dict(zip(distinct, group, strict=True)), set(), {doc: [] for doc, _ in texts}
    for doc, number, line in sorted(lines):
        if of[line] in seen:
            out[doc].append(number)
        seen.add(of[line])
    return out


def test_matches_all_pairs(spark):
    rng = random.Random(8)
    make = lambda: " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 8))) for _ in range(rng.randint(1, 40)))
    base = [make() for _ in range(40)]
    vary = lambda line: line[: (at := rng.randrange(len(line)))] + rng.choice(["", "z", "."]) + line[at + 1 :]
    texts = [(i, "\n".join(rng.choice([make(), rng.choice(base), vary(rng.choice(base)), "", "  ", "ab"]) for _ in range(rng.randint(0, 12)))) for i in range(60)]
    texts += [(100, None), (101, ""), (102, "\n\n"), (103, "x" * 30_000 + "\n" + "x" * 30_001), (104, " ab \nab")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, n_lines string")
    found = find_repeated_lines(docs)
    want, got = expected(texts), {r.doc_id: r for r in remove_repeated_lines(found).collect()}
    assert {i: list(r.repeated_lines) for i, r in got.items()} == want
    for doc, text in texts:
        assert got[doc].text == (None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in want[doc]))


def test_short_and_long_rows_of_one_pattern_are_linked(spark):
    pattern = "abcdefghijklmnopqrst"
    heads = ["".join(random.Random(i).choices("0123456789", k=8)) for i in range(60)]
    lines = [(i, head + pattern * 2) for i, head in enumerate(heads)] + [(1000, pattern * 2), (1001, pattern * 10)]
    groups = line_groups(spark.createDataFrame([(i, line + PADDING) for i, line in lines], "line long, text string"))
    assert sorted((r.line, r.component) for r in groups.collect()) == [(1000, 1000), (1001, 1000)]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a line\nmore"), (1, "a line\nmore"), (None, "a line"), (1, "a line")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_lines, len(r.repeated_lines)) for r in find_repeated_lines(docs).collect())
    assert got == [(0, 1, 0), (1, 1, 1), (1, 2, 1), (1, 2, 1)]
    assert find_repeated_lines(docs.limit(0)).count() == 0


def test_each_line_is_hashed_once(spark, tmp_path, monkeypatch):
    log, hashed = str(tmp_path / "lines"), line_dedup._bands

    def counted(batches):
        for batch in batches:
            with open(log, "a") as out:
                out.write("".join(f"{line}\n" for line in batch.column("line").to_pylist()))
            yield from hashed(iter([batch]))

    monkeypatch.setattr(line_dedup, "_bands", counted)
    lines = spark.createDataFrame([(i, f"a line that is the same but for its number {i}" + PADDING) for i in range(50)], "line long, text string")
    assert line_groups(lines).select("component").distinct().count() == 1
    with open(log) as found:
        assert sorted(map(int, found)) == list(range(50))


def test_texts_of_unlike_lines_are_not_compared(spark, tmp_path, monkeypatch):
    log, compare = str(tmp_path / "pairs"), line_dedup._similar

    def counted(batches, percent):
        for batch in batches:
            with open(log, "a") as out:
                out.write("".join(f"{a} {b}\n" for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())))
            yield from compare(iter([batch]), percent)

    monkeypatch.setattr(line_dedup, "_similar", counted)
    rng = random.Random(3)
    make = lambda size: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=size))
    shared = make(200)
    lines = [(i, shared + make(150)) for i in range(60)]
    lines += [(100, lines[0][1] + "!"), (101, make(90))]
    groups = line_groups(spark.createDataFrame([(i, line + PADDING) for i, line in lines], "line long, text string"))
    assert sorted((r.line, r.component) for r in groups.collect()) == [(0, 0), (100, 0)]
    with open(log) as found:
        assert set(found.read().splitlines()) == {"0 100"}
