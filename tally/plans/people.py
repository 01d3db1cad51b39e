"""Directors and actors as people: names spelt in two ways, and standing among those who worked together.

*Spellings.*  Two names are one edit apart exactly if they agree after one character is left out
of one or both, so each name is entered under itself and under every form with one character
missing, and pairs come from equal forms.

*Influence.*  A random walk from one person to another goes by way of a title they share.  What
each person passes on is summed per title and handed to the others in it, so the work grows with
the number of credits and no pairs of people are built.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.session import stored
from tally.sources import tables


def credits(docs: DataFrame) -> DataFrame:
    """``show_id, name``: everybody a title credits, once, whether as director, cast or both.

    Documents with the same ``show_id`` count once; null and empty names are left out.
    """
    none = F.array().cast("array<string>")
    names = F.array_union(F.coalesce("director", none), F.coalesce("cast", none))
    return (docs.dropDuplicates(["show_id"]).select("show_id", F.explode(names).alias("name"))
            .where("name <> ''"))


def _shortened(names: DataFrame) -> DataFrame:
    """``key, name, place, letter``: each compared form whole (place -1) and without each of its characters."""
    form = F.col("form")
    whole = F.array(F.struct(form.alias("key"), F.lit(-1).alias("place"), F.lit("").alias("letter")))
    without = F.transform(F.sequence(F.lit(1), F.length(form)), lambda i: F.struct(
        F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.length(form))).alias("key"),
        i.alias("place"), F.substring(form, i, F.lit(1)).alias("letter")))
    return names.select("name", F.inline(F.concat(whole, without)))


def credit_name_variants(docs: DataFrame) -> DataFrame:
    """Pairs of names that are equal but for case and spacing, or one edit apart, with their titles.

    An edit inserts, removes or replaces one character or swaps two neighbouring ones.
    ``shared_titles`` counts the titles that credit both names, which speaks for two people.
    """
    people = stored(credits(docs), "credits")
    form = F.trim(F.regexp_replace(F.lower("name"), r"(?U)\s+", " "))
    titles = stored(people.groupBy("name").agg(F.count(F.lit(1)).alias("titles"))
                    .withColumn("form", form).where("form <> ''"), "names")
    entries = _shortened(titles)
    one = entries.toDF("name_a", "key", "place_a", "letter_a")
    other = entries.toDF("name_b", "key", "place_b", "letter_b")
    either_whole = (F.col("place_a") == -1) | (F.col("place_b") == -1)
    replaced = F.col("place_a") == F.col("place_b")
    swapped = (F.abs(F.col("place_a") - F.col("place_b")) == 1) & (F.col("letter_a") == F.col("letter_b"))
    pairs = stored(one.join(other, "key").where(F.col("name_a") < F.col("name_b"))
                   .where(either_whole | replaced | swapped).select("name_a", "name_b").distinct(), "name-pairs")

    shared = (people.withColumnRenamed("name", "name_a").join(pairs, "name_a")
              .join(people.withColumnRenamed("name", "name_b"), ["show_id", "name_b"])
              .groupBy("name_a", "name_b").agg(F.count(F.lit(1)).alias("shared")))
    return (pairs.join(titles.select(F.col("name").alias("name_a"), F.col("titles").alias("titles_a")), "name_a")
            .join(titles.select(F.col("name").alias("name_b"), F.col("titles").alias("titles_b")), "name_b")
            .join(shared, ["name_a", "name_b"], "left")
            .select("name_a", "name_b", "titles_a", "titles_b", F.coalesce("shared", F.lit(0)).alias("shared_titles")))


def people_influence(docs: DataFrame, follow: float = 0.85, error: float = 4e-4) -> DataFrame:
    """``name, titles, influence``: the share of steps a random walk spends with each person.

    With probability ``follow`` a step goes to somebody who shares a title, in proportion to the
    number of titles shared, and otherwise to anybody; from a person without partners it goes to anybody.

    The shares are in proportion to y = 1 + follow * (what the partners of each person pass on of
    their y), which leaves people without partners at 1.  Chebyshev's iteration solves this in a third
    of the rounds that plain repetition takes.  Where no y is off its equation by more than ``error``, every
    y is right within that part of itself, so the loop stops there.

    The credits stay cached by title, in order, so a round moves only what people pass on, not the credits,
    as long as the people fit a broadcast.
    """
    people = stored(credits(docs), "credits")
    partners = people.groupBy("show_id").agg((F.count(F.lit(1)) - 1).alias("partners")).where("partners > 0")
    linked = (people.join(partners, "show_id").repartition("show_id").sortWithinPartitions("show_id")
              .persist(StorageLevel.MEMORY_AND_DISK))
    title = Window.partitionBy("show_id")
    links = linked.groupBy("name").agg(F.sum("partners").alias("links"))
    state = stored(links.select("name", "links", F.lit(0.0).alias("before"), F.lit(1.0).alias("y")), "influence")

    step = 1.0
    while True:
        passed = linked.select("show_id", "name").join(state.select("name", (F.col("y") / F.col("links")).alias("part")), "name")
        # A title hands a person what all in it pass on, without that person's own part.
        received = (passed.select("name", (F.sum("part").over(title) - F.col("part")).alias("part"))
                    .groupBy("name").agg(F.sum("part").alias("received")))
        target = 1 + follow * F.col("received")
        state = stored(state.join(received, "name").withColumn("target", target).select(
            "name", "links", F.col("y").alias("before"),
            (step * (F.col("target") - F.col("before")) + F.col("before")).alias("y"),
            F.abs(F.col("target") - F.col("y")).alias("off")), "influence")
        if (state.agg(F.max("off")).first()[0] or 0.0) <= error:
            break
        step = 1 / (1 - follow ** 2 / 2) if step == 1.0 else 1 / (1 - follow ** 2 * step / 4)
    linked.unpersist()

    found = stored(people.groupBy("name").agg(F.count(F.lit(1)).alias("titles"))
                   .join(state.select("name", "before"), "name", "left")
                   .select("name", "titles", F.coalesce("before", F.lit(1.0)).alias("y")), "influence")
    total = found.agg(F.sum("y").alias("total"))
    return found.join(F.broadcast(total)).select("name", "titles", (F.col("y") / F.col("total")).alias("influence"))


def credit_name_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit_name_variants(tables.title_docs(spark, data_dir))


def people_influence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return people_influence(tables.title_docs(spark, data_dir))
