"""Technology mentions in free-text offer requirements, which the fact tables do not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    bool_or,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
)

from offerlake.analytics.stacks import with_stacks
from offerlake.functions.labels import REQUIRED
from offerlake.functions.lists import or_empty
from offerlake.operators.dimensions import Dimensions
from offerlake.operators.silver import Silver

# Word characters for boundary matching, so that C does not match in C++, nor SQL in MySQL.
_WORD_CHARACTERS = r"\p{L}0-9+#"
_WORD = f"[{_WORD_CHARACTERS}]+"


def named_technologies(silver: Silver, dimensions: Dimensions) -> DataFrame:
    """Find technology names in requirement texts using case-insensitive, whole-word matching.

    Returns one row per offer and technology with the number of matching `texts`, `is_required` if
    any of them is required, and `is_listed` if the offer also lists the technology. Joining on the
    first word of each name avoids comparing every text with the whole dimension.
    """
    escaped_name = regexp_replace("name", r"\p{Punct}", r"\\$0")
    boundaries = lit(f"(?:^|[^{_WORD_CHARACTERS}])"), lit(f"(?![{_WORD_CHARACTERS}])")
    names = dimensions.ids("technology", "name").where("name != ''")
    names = names.withColumn("name", lower("name")).select(
        "d_technology_id",
        regexp_extract("name", _WORD, 0).alias("word"),
        concat(boundaries[0], escaped_name, boundaries[1]).alias("pattern"),
        "name",
    )
    # The empty string is the join key for names that contain no word characters.
    words = array_append(array_distinct(regexp_extract_all("text", lit(_WORD), 0)), "")
    matches = (
        silver.children("requirements")
        .withColumn("text", lower("requirement_text"))
        .withColumn("word", explode(words))
        .join(names, "word")
        .where("word = name OR text RLIKE pattern")
        .groupBy("offer_id", "offer_date", "d_technology_id")
        .agg(
            count("*").alias("texts"),
            bool_or(col("requirement_type_id").eqNullSafe(REQUIRED)).alias(
                "is_required"
            ),
        )
    )
    matches_silver = Silver(
        matches, {"technologies": silver.child_table("technologies")}
    )
    is_listed = array_contains(or_empty("technology_ids"), col("d_technology_id"))
    matches_with_stacks = with_stacks(matches_silver, dimensions, "left")
    return matches_with_stacks.select(*matches.columns, is_listed.alias("is_listed"))
