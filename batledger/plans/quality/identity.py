"""Entity resolution for people recorded under more than one playerid."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lower,
    octet_length,
    pandas_udf,
    substring,
    trim,
    when,
)

from batledger.functions.columns import all_not_null, total
from batledger.functions.people import trimmed_or_null
from batledger.operators.components import find_member_components
from batledger.operators.spelling import find_fuzzy_matches
from batledger.schemas import TEXT
from batledger.sources.datasets import Datasets
from batledger.sources.scratch import materialize

BIRTH_DATE_COLUMNS = ["birthyear", "birthmonth", "birthday"]

# IDs from external registries, used to link playerids that belong to the same person.
EXTERNAL_ID_COLUMNS = ["retroid", "bbrefid"]


def find_probable_duplicates(people: DataFrame) -> DataFrame:
    """Find pairs with the same birth date and first initial, and last names within edit distance 2.

    Matching ignores case, leading and trailing spaces, and the Unicode composition of accents.
    """
    required_columns = [
        *BIRTH_DATE_COLUMNS,
        trimmed_or_null("namefirst"),
        trimmed_or_null("namelast"),
    ]
    normalized = people.filter(all_not_null(required_columns)).select(
        "playerid",
        *BIRTH_DATE_COLUMNS,
        substring(_normalize_name("namefirst"), 1, 1).alias("initial"),
        _normalize_name("namelast").alias("surname"),
    )
    pairs = find_fuzzy_matches(
        normalized, "playerid", "surname", [*BIRTH_DATE_COLUMNS, "initial"]
    )
    return pairs.toDF("player_a", "player_b", "distance")


def _normalize_name(col_name: str) -> Column:
    # ASCII names are already in NFC form, so pass nulls in their place for the UDF to skip.
    non_ascii_name = when(octet_length(col_name) > length(col_name), col(col_name))
    return lower(
        trim(coalesce(pandas_udf(_normalize_nfc, TEXT)(non_ascii_name), col_name))
    )


def _normalize_nfc(names: pd.Series) -> pd.Series:
    return names.map(
        lambda name: unicodedata.normalize("NFC", name), na_action="ignore"
    )


def resolve_identities(people: DataFrame, seasons: DataFrame) -> DataFrame:
    """Group playerids linked transitively by shared external IDs, and sum each person's hits."""
    external_ids = people.unpivot(
        "playerid", EXTERNAL_ID_COLUMNS, "register", "register_id"
    ).filter(trimmed_or_null("register_id").isNotNull())
    components = find_member_components(
        external_ids, "playerid", ["register", "register_id"]
    )
    player_hits = seasons.groupBy("playerid").agg(F.sum("hits").alias("hits"))
    players = materialize(
        people.join(components, "playerid", "left")
        .join(player_hits, "playerid", "left")
        .select(
            "playerid", coalesce("component", "playerid").alias("person_id"), "hits"
        )
    )
    person_totals = players.groupBy("person_id").agg(
        count("*").alias("ids"), total("hits").alias("person_hits")
    )
    return players.join(materialize(person_totals), "person_id").select(
        "playerid", "person_id", "ids", "person_hits"
    )


def duplicate_player_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of biographies that probably describe the same person."""
    return find_probable_duplicates(Datasets(spark, data_dir).people)


def player_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each playerid to a canonical person ID using shared external IDs."""
    datasets = Datasets(spark, data_dir)
    return resolve_identities(datasets.people, datasets.seasons)
