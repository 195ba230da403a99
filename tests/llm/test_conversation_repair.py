import itertools
import random
import re

from pyspark.sql import functions as F

from kassa.llm import conversation_repair as cr


def all_repairs(codes, most_inserts):
    """Every list of edits with up to most_inserts insertions, by trying all of them."""
    for n in range(most_inserts + 1):
        for places in itertools.combinations_with_replacement(range(len(codes) + 1), n):
            options = []
            for k in range(len(codes) + 1):
                options += [[(2, "I", r) for r in "ua"]] * places.count(k)
                if k < len(codes):
                    role, cut = codes[k].lower(), codes[k].isupper()
                    own = [(3, "D", "")]
                    if role != "d":
                        own += [(cut, "K", role), (2 + cut, "R", "u"), (2 + cut, "R", "a")]
                    options.append(own)
            for edits in itertools.product(*options):
                if re.fullmatch("(s?(ua)+)?", "".join(r for _, _, r in edits)):
                    yield sum(c for c, _, _ in edits), "".join(e for _, e, _ in edits)


def test_cheapest_edits_match_trying_all():
    rng = random.Random(1)
    cases = ["", "u", "s", "sa", "au", "dd", "uua", "UA"] + ["".join(rng.choices("suaxdSUAX", k=rng.randint(1, 4))) for _ in range(40)]
    for codes in cases:
        assert cr.cheapest_edits(codes) == min(all_repairs(codes, 3)), codes


def test_blocks_give_the_same_edits_as_the_whole():
    rng = random.Random(2)
    for n in (65, 200, 333):
        codes = "".join(rng.choices("suaxdUA", weights=[1, 9, 9, 1, 2, 2, 2], k=n))
        whole = min(cr._derive([cr._turn_edits(c) for c in codes], "", cr.ENDS).values())
        assert cr.cheapest_edits(codes) == whole


# The turns are made up for the test.
TURNS = [
    (1, 1, "system", "Be kind."), (1, 2, "user", "Hi!"), (1, 3, "assistant", "Hello."),
    (2, 1, "user", "One?"), (2, 1, "user", "One?"), (2, 4, "user", "Two"), (2, 5, "assistant", " \n"),
    (3, None, None, "Odd."), (3, None, "user", None),
    (4, 7, "assistant", "Alone."), (None, 1, "user", "Whose?"),
]


def test_faults_edits_and_turns(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("cost", F.lit("clash"))
    rows = {r["conv_id"]: tuple(r)[1:] for r in cr.repair_conversations(turns.repartition(3)).collect()}
    assert rows == {
        1: (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")]),
        2: (2, 1, 1, 1, 2, 9, "KDRD", [("user", "One?"), ("assistant", "Two")]),
        3: (0, 1, 0, 0, 1, 6, "DD", []),
        4: (0, 0, 0, 0, 0, 2, "IK", [("user", ""), ("assistant", "Alone.")]),
    }


def test_long_conversation_and_empty_table(spark):
    turns = spark.range(20_000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"),
    )
    found = cr.repair_conversations(turns).first()
    assert found["cost"] == 0 and found["audit"] == "K" * 20_000 and len(found["repaired"]) == 20_000
    assert cr.repair_conversations(turns.limit(0)).count() == 0
