"""Near-duplicate groups where many copies lie just below the threshold."""

from marketlake.llm import near_duplicates


def test_copies_below_the_threshold_are_not_paired_with_a_whole_group(spark, monkeypatch):
    # Made-up texts: one with a single word changed in each copy, and others with three of twelve common changes.
    text = [f"w{k}" for k in range(150)]
    changes = [{7 + k % 60: f"own{k}"} for k in range(80)]
    changes += [{75 + 6 * ((k + j * (1 + k // 12)) % 12): "other" for j in range(3)} for k in range(36)]
    copies = [" ".join(change.get(at, word) for at, word in enumerate(text)) for change in changes]
    docs = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")

    paired, links_of = [], near_duplicates._links

    def counted(pairs, *rest):
        paired.append(pairs.distinct().count())
        return links_of(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_links", counted)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}

    sets = [{tuple(words[k : k + 5]) for k in range(146)} for words in map(str.split, copies)]
    expected = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b in range(a):
            if 100 * len(one & sets[b]) >= 85 * len(one | sets[b]):
                low, high = sorted((expected[a], expected[b]))
                expected = [low if group == high else group for group in expected]
    assert got == dict(enumerate(expected))
    assert len(set(expected)) > 1
    assert sum(paired) < 10 * len(copies), paired
