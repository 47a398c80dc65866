"""Exact duplicates by deterministic block naming.

Each text, white space deleted, is cut into blocks of a fixed size.  Sorting
brings equal blocks together and gives each distinct block one integer name;
adjacent names are then paired and the pairs named the same way, until one
name stands for the whole text.  Two texts get the same name only if they are
equal character by character, so no digest can merge different texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.words import text_or_empty, without_blanks
from tallyline.sources.staging import stage


def _name_units(units: DataFrame, keys: list[str], keep: list[str], salts: int) -> DataFrame:
    """One integer per distinct value of ``keys``: the number of its first unit.

    ``units`` comes straight from a table, so a task that runs again numbers
    its rows as before.
    Sorting happens within (value, salt), so a value that fills a third of all
    units is spread over ``salts`` tasks; the few survivors of each salt are
    then sorted once more without it.
    """
    numbered = (units.withColumn("unit", F.monotonically_increasing_id())
                .withColumn("salt", F.pmod(F.xxhash64("unit"), F.lit(salts))))
    alike = Window.partitionBy(*keys, "salt")
    local = numbered.withColumn("first_unit", F.min("unit").over(alike))
    is_first = F.col("unit") == F.col("first_unit")
    local = stage(local.select(
        *keep, "first_unit", is_first.alias("is_first"),
        *[F.when(is_first, F.col(key)).alias(key) for key in keys]), "local_names")
    renamed = (local.where("is_first")
               .select("first_unit", F.min("first_unit").over(Window.partitionBy(*keys))
                       .alias("name"))
               .where("name <> first_unit"))
    return stage(local.select(*keep, "first_unit").join(renamed, "first_unit", "left")
                 .select(*keep, F.coalesce("name", "first_unit").alias("name")), "names")


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                block_chars: int = 4096, salts: int = 64) -> DataFrame:
    """For every row the row that stays of all rows with an equal text.

    Texts are equal when identical after deleting ASCII white space.  The row
    with the most characters in its original text stays, then the smallest id.
    Returns the id column, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the text without white space).

    A NULL text counts as empty and all empty texts are equal.  Rows without
    an id take part and stay only if no equal row has an id.  Of rows repeated
    with the same id exactly one is kept.  An empty table gives an empty
    result; other columns are ignored.
    """
    text = text_or_empty(text_column)
    squeezed = docs.select(
        F.col(id_column).alias("id"), F.length(text).alias("chars"),
        without_blanks(text).alias("squeezed"))
    blocks = F.regexp_extract_all("squeezed", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    rows = (squeezed
            .select(F.monotonically_increasing_id().alias("row"), "id", "chars",
                    F.unhex(F.sha2("squeezed", 256)).alias("digest"),
                    F.when(F.col("squeezed") == "", F.array(F.lit(""))).otherwise(blocks)
                    .alias("blocks"))
            .select("row", "id", "chars", "digest", F.size("blocks").alias("units"),
                    F.posexplode("blocks").alias("position", "block")))
    facts = ["row", "id", "chars", "digest", "units", "position"]
    level = first = _name_units(rows, ["block"], facts, salts)

    depth, named = 0, []
    while True:
        named.append(level.where("units = 1").select("row", F.lit(depth).alias("depth"), "name"))
        if level.where("units > 1").isEmpty():
            break
        pairs = (level.where("units > 1")
                 .groupBy("row", (F.col("position") / 2).cast("int").alias("half"))
                 .agg(F.max(F.when(F.col("position") % 2 == 0, F.col("name"))).alias("left"),
                      F.max(F.when(F.col("position") % 2 == 1, F.col("name"))).alias("right"),
                      F.ceil(F.first("units") / 2).cast("int").alias("units"))
                 .withColumnRenamed("half", "position"))
        level = _name_units(stage(pairs, "pairs"), ["left", "right"], ["row", "units", "position"], salts)
        depth += 1

    whole = first.where("position = 0").select("row", "id", "chars", "digest", "units", "name")
    identity = whole.where("units = 1").select(
        "row", "id", "chars", "digest", F.lit(0).alias("depth"), "name")
    for longer in named[1:]:
        identity = identity.unionByName(
            whole.where("units > 1").drop("name", "units").join(longer, "row"))
    identity = stage(identity, "identities")
    best = stage(identity.groupBy("depth", "name").agg(
        F.min(F.struct((-F.col("chars")).alias("chars"), F.col("id").isNull().alias("no_id"),
                       "id", "row")).alias("best"),
        F.count(F.lit(1)).alias("group_size")), "groups")
    return (identity.join(best, ["depth", "name"])
            .select(F.col("id").alias(id_column), F.col("best.id").alias("keep_id"),
                    "group_size", (F.col("row") == F.col("best.row")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
