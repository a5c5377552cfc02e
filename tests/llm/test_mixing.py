import pytest
from pyspark.sql import functions as F

from callstream.llm import mixing
from callstream.llm.texts import word_count


def fill(sizes, weights, total):
    """Share a total by weight, giving what is over a cap to the others."""
    target, left = {}, dict(sizes)
    while left:
        unit = (total - sum(target.values())) / sum(weights[s] for s in left)
        full = [s for s in left if 2 * sizes[s] < unit * weights[s]]
        if not full:
            return target | {s: unit * weights[s] for s in left}
        for s in full:
            target[s] = 2 * left.pop(s)
    return target


def highest_quotients(claims, seats):
    won = dict.fromkeys(claims, 0)
    for _ in range(seats):
        won[max(claims, key=lambda s: (claims[s] / (2 * won[s] + 1), -s))] += 1
    return won


@pytest.mark.parametrize("seats", [0, 1, 7, 100, 1001])
def test_apportionment_gives_seats_by_highest_quotients(spark, seats):
    claims = {i: float(c) for i, c in enumerate([53, 24, 23, 7, 1, 0, 310, 9, 9])}
    rows = spark.createDataFrame([(i, c, seats) for i, c in claims.items()],
                                 "party int, claim double, seats long")
    got = mixing.apportion(rows, [], ["party"], "claim", "seats", "won").collect()
    assert {r["party"]: r["won"] for r in got} == highest_quotients(claims, seats)


def test_targets_and_words_taken(spark):
    # a hot source, a small one, ties and a null source
    sizes = {"a": 40, "b": 900, "c": 900, None: 10, "d": 3000}
    rows = [(i, "w " * (n // 10), s) for s, n in sizes.items() for i in range(10)]
    docs = spark.createDataFrame([(k, *r[1:]) for k, r in enumerate(rows)],
                                 "doc_id long, text string, source string")
    got = mixing.mix(docs, block_words=1).collect()
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    want = fill(sizes, weights, 1.5 * sum(sizes.values()))
    for source, target in want.items():
        mine = [r for r in got if r["source"] == source]
        assert len(mine) == 10
        assert mine[0]["target"] == pytest.approx(target)
        assert abs(sum(r["taken"] for r in mine) - target) <= 1
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    again = mixing.mix(docs.repartition(3), block_words=1).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_a_small_source_of_short_texts_reaches_its_target(spark):
    docs = spark.range(20_000).selectExpr(
        "id as doc_id", "if(id < 200, 'one two three', repeat('word ', 20)) as text",
        "if(id < 200, 'small', 'large') as source")
    got = mixing.mix(docs).groupBy("source").agg(F.sum("taken").alias("n"),
                                                 F.first("target").alias("target"))
    for row in got.collect():
        assert abs(row["n"] - row["target"]) <= mixing.BLOCK_WORDS


def test_mixed_documents_hold_the_words_taken(odd_docs):
    doubled = odd_docs.union(odd_docs)  # every row twice
    taken = mixing.mix(doubled).agg(F.sum("taken")).first()[0]
    mixed = mixing.mixed_documents(doubled)
    assert mixed.columns == doubled.columns
    assert mixed.agg(F.sum(word_count(F.col("text")))).first()[0] == taken
    kept = {r["text"] for r in doubled.collect()}
    assert all(any(t and t.startswith(r["text"]) for t in kept) for r in mixed.collect())


def test_nothing_to_mix(no_docs, odd_docs):
    assert mixing.mix(no_docs).count() == 0
    blank = odd_docs.where("doc_id < 3")
    assert [r["taken"] for r in mixing.mix(blank).collect()] == [0, 0, 0]


def test_sources_of_a_few_words_reach_their_targets(spark):
    # made-up sources of 3, 40 and 20,000 words
    rows = [(1, "one two three", "a"), (2, "w " * 40, "b"), *[(i, "w " * 100, "c") for i in range(3, 203)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs).groupBy("source").agg(F.sum("taken").alias("taken"),
                                                   F.first("target").alias("target")).collect()
    assert {r["source"]: r["taken"] for r in found}["a"] == 6
    assert all(abs(r["taken"] - r["target"]) <= 0.02 * r["target"] + 1 for r in found)
