"""Near-duplicate components and benchmark leaks against brute force on small rows."""

import random
from itertools import combinations

from tests.llm.brute import components, shingle_set
from urbangrid.llm.decontamination import benchmark_leaks, drop_leaks
from urbangrid.llm.jaccard_join import similarity_components


def similar_texts(seed):
    """Made-up texts: copies, near copies at all distances, shared passages, odd rows."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(4))
    texts = [None, "", " \n", "One two", "one TWO", "one two three", "É é", "é é"]
    passage = [word() for _ in range(40)]
    for size in (6, 30, 60, 200):
        base = [word() for _ in range(size)]
        for changes in (0, 0, 1, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(changes):
                copy[draw.randrange(size)] = word()
            texts.append(" ".join(copy))
        texts += [" ".join(passage + base[:k]) for k in (2, 4, 8, 20)]
    base = [word() for _ in range(80)]
    for k in range(30):
        base[draw.randrange(80)] = word()
        texts.append("\n".join(base))
    return texts


def test_components_match_brute_force(spark):
    for seed, size in ((1, 32), (2, 2)):
        texts = similar_texts(seed)
        sets = [shingle_set(text) for text in texts]
        links = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and
                 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
        want = components(range(len(texts)), links)
        rows = [(k, text, 0) for k, text in enumerate(texts)]
        docs = spark.createDataFrame(rows + rows[9:10] + [(None, texts[9], 0)],
                                     "doc_id long, text string, component_id int")
        got = similarity_components(docs, group_size=size).collect()
        assert len(got) == len(rows) + 2
        for row in got:
            if row.doc_id is None:
                assert row.component_id is None
            else:
                assert (row.n_shingles, row.component_id) == (
                    len(sets[row.doc_id]), want[row.doc_id])


def test_empty_table_has_no_components(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert similarity_components(docs.limit(0)).count() == 0
    assert [tuple(x) for x in similarity_components(docs).collect()] == [(1, 0, 1)]


def test_leaks_match_brute_force(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(3))
    items = [" ".join(word() for _ in range(n)) for n in (2, 5, 6, 9, 12, 25, 40, 41, 90, 300)]
    items += [None, " ", items[4]]
    texts = [None, "", items[0], items[0].upper()]
    for item in items[1:10]:
        for changes in (0, 1, 2, 6):
            inside = item.split()
            for _ in range(changes):
                inside[draw.randrange(len(inside))] = word()
            texts.append(" ".join([word() for _ in range(700)] + inside + [word()] * 30).title())
    want = set()
    for a, text in enumerate(texts):
        for b, item in enumerate(items):
            own = shingle_set(item)
            if own and 100 * len(own & shingle_set(text)) >= 80 * len(own):
                want.add((a, b, len(own), len(own & shingle_set(text))))
    docs = spark.createDataFrame([(k, x, 1) for k, x in enumerate(texts)] + [(5, texts[5], 1)],
                                 "doc_id long, text string, token int")
    rows = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = [tuple(x) for x in benchmark_leaks(docs, rows).collect()]
    assert len(got) == len(want) and set(got) == want
    assert any(shared < size for _, _, size, shared in want)
    left = drop_leaks(docs, rows)
    assert left.columns == docs.columns
    assert {x.doc_id for x in left.collect()} == set(range(len(texts))) - {a for a, *_ in want}
    assert benchmark_leaks(docs.limit(0), rows).count() == 0
    assert benchmark_leaks(docs, rows.limit(0)).count() == 0
