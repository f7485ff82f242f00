"""The film catalogue loaded from nested JSON documents into relational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.loading import replace_table
from lakeshore.session import checkpoint_root, stable_output_dir
from lakeshore.sources.files import scan_json
from lakeshore.sources.schemas import TABLE_SCHEMAS


def film_tables(films: DataFrame) -> dict[str, DataFrame]:
    """Film, actor, cast and feature tables from films with nested lists.

    The cast keeps each list's order and its repeated and NULL elements. An actor whose
    name differs between films has the greatest of them.
    """
    cast = films.select("film_id", F.posexplode("actors").alias("place", "actor")).select(
        "film_id", (F.col("place") + 1).alias("position"), "actor.*")
    names = cast.filter("actor_id IS NOT NULL").groupBy("actor_id").agg(F.max(F.struct("first_name", "last_name")).alias("name"))
    return {
        "film": films.drop("actors", "special_features"),
        "film_cast": cast,
        "film_actor": names.select("actor_id", "name.*"),
        "film_feature": films.select("film_id", F.explode("special_features").alias("feature")).distinct(),
    }


def load_film_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Load the JSON documents under ``folder``, one object per film, and return the cast.

    A document that does not fit the catalogue's schema stops the load before any table is
    replaced.
    """
    checkpoint_root(spark)
    films = scan_json(spark, folder, TABLE_SCHEMAS["films"], strict=True).checkpoint()
    stored = {name: replace_table(spark, table, name, stable_output_dir(spark, name)) for name, table in film_tables(films).items()}
    return stored["film_cast"]
