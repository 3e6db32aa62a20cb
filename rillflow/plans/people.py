"""Person and city jobs: the join family, a broadcast age lookup and a profile report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillflow.operators import joins as J
from rillflow.session import job_folder
from rillflow.sinks import files as K
from rillflow.tables import load


def _sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, folder, "person"), load(spark, folder, "person_city")


def person_city_inner_join(spark: SparkSession, folder: str) -> DataFrame:
    """Persons with their cities; every matching pair, repeats kept."""
    person, city = _sides(spark, folder)
    return person.join(city, "person_id", "inner").select("person_id", "name", "city")


INNER_JOIN_SQL = "SELECT p.person_id, p.name, c.city FROM person p JOIN person_city c USING (person_id)"


def person_city_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Matching person and city rows kept whole as a nested pair."""
    person, city = _sides(spark, folder)
    return J.nested_pairs(person, city, "person_id", "person", "residence")


PAIRS_SQL = """
SELECT {'person_id': p.person_id, 'name': p.name} AS person, {'person_id': c.person_id, 'city': c.city} AS residence
FROM person p JOIN person_city c ON p.person_id = c.person_id
"""


def person_city_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every person with each matching city, or a null city."""
    person, city = _sides(spark, folder)
    return person.join(city, "person_id", "left").select("person_id", "name", "city")


LEFT_JOIN_SQL = "SELECT p.person_id, p.name, c.city FROM person p LEFT JOIN person_city c USING (person_id)"


def person_city_right_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every city row with the matching person's name, or a null name."""
    person, city = _sides(spark, folder)
    return person.join(city, "person_id", "right").select(city["person_id"], "name", "city")


RIGHT_JOIN_SQL = "SELECT c.person_id, p.name, c.city FROM person p RIGHT JOIN person_city c ON p.person_id = c.person_id"


def person_city_full_join(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join; the id comes from whichever side exists."""
    person, city = _sides(spark, folder)
    return person.join(city, "person_id", "full").select("person_id", "name", "city")


FULL_JOIN_SQL = """
SELECT coalesce(p.person_id, c.person_id) AS person_id, p.name, c.city
FROM person p FULL JOIN person_city c ON p.person_id = c.person_id
"""


def latest_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Name to age, taking the highest version of every name."""
    return J.latest_by_version(load(spark, folder, "name_age"), "name", ["age"])


def with_age(df: DataFrame, ages: DataFrame) -> DataFrame:
    """Add ``age`` by exact name; the lookup is broadcast once its size is proven small."""
    return J.lookup(df, "name", ages, "name", ["age"])


def broadcast_age_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every person with the age looked up by exact name (null on a miss)."""
    person, _ = _sides(spark, folder)
    return with_age(person, latest_ages(spark, folder)).select("person_id", "name", "age")


_AGES = "WITH a AS (SELECT name, arg_max_null(age, version) AS age FROM name_age GROUP BY name)"

AGE_LOOKUP_SQL = _AGES + " SELECT p.person_id, p.name, a.age FROM person p LEFT JOIN a ON a.name = p.name"


def person_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every person with each city (or null) and the looked-up age."""
    return with_age(person_city_left_join(spark, folder), latest_ages(spark, folder)).select(
        "person_id", "name", "city", "age"
    )


def person_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """The profiles written as headerless CSV files, read back."""
    out = job_folder(spark, "person_profile_report") + "/profiles"
    K.write_csv(person_profiles(spark, folder), out)
    return K.read_csv(spark, out, "person_id bigint, name string, city string, age int")


PROFILE_SQL = _AGES + """
SELECT p.person_id, p.name, c.city, a.age
FROM person p LEFT JOIN person_city c ON c.person_id = p.person_id LEFT JOIN a ON a.name = p.name
"""
