"""Entity resolution of merchant descriptors into brands.

A stored merchant name is only a descriptor's first word, which may have a payment processor prefix, be
truncated or vary in spelling. Variants are linked through the merchant numbers they share, which avoids
pairwise name comparisons:

1. Normalize every name and descriptor to a business name. The number of words in a town name is inferred from
   descriptor suffixes shared by unrelated merchants.
2. Select each merchant's most frequent name, in full where a descriptor has more than the first word.
3. Treat a name that mostly occurs as a prefix of one longer name as truncated, and complete it.
4. Group merchants with the same name and category into a brand, imputing a missing category with the name's mode.
   A name whose merchants span many categories is treated as a payment terminal code rather than a brand.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.fields import COUNTRY_SUFFIX
from cardsieve.functions.text import upper_without_accents, words
from cardsieve.functions.transactions import has_merchant
from cardsieve.operators.joins import lookup_join
from cardsieve.operators.keys import most_frequent
from cardsieve.profiles.merchants import MERCHANT_KEY
from cardsieve.sources.scratch import materialize

# A name is a terminal code if no category has more than this share of its merchants.
MAX_CODE_CATEGORY_SHARE = 0.25

_BRAND_KEY = ["brand_name", "brand_category"]
_PROCESSOR_PREFIX = r"^\W*(?:[A-Z0-9]{1,4} ?\*\s*)+"
_DETACHED_PREFIX = r"^(\w{1,4}) \*"
_STATE_OR_PHONE = rf"\s+(?:\S\S ?(?i:{COUNTRY_SUFFIX})?|[\d-]+)\z"
# A store number marks the end of the name. Digits within a word (B2B) and slashes (A/C) are part of the name.
_STORE_NUMBER = r"(?s)(?<=.)(?:# ?\d| \d+(?!\S)|(?<!\d)\d{3}).*"
_WEB_ADDRESS_OR_ADDENDUM = r"(?<=.)(?:/\S+\.\S+|\\\S*|'S\b)"


def normalize_business_name(text: Column) -> Column:
    """Uppercase `text` and strip accents, processor prefixes, store numbers, web addresses and punctuation."""
    name = upper_without_accents(text)
    for pattern in (
        _PROCESSOR_PREFIX,
        _STORE_NUMBER,
        _WEB_ADDRESS_OR_ADDENDUM,
        r"[^\p{L}\p{N} ]",
        " (?= )",
    ):
        name = F.regexp_replace(name, pattern, "")
    return F.trim(name)


def resolve_brands(transactions: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Return one row per merchant with its resolved brand. `brand_id` is the brand's minimum merchant number.

    `descriptors` holds the `merchant_number` and full `descriptor` of each feed line.
    """
    parsed_descriptors = materialize(_parse_descriptors(descriptors))
    variants = materialize(_count_name_variants(transactions, parsed_descriptors))
    nonempty_variants = variants.where(F.col("name") != "")
    primary_names = materialize(_select_primary_names(nonempty_variants))
    brand_name = F.coalesce("completed_name", "leading_name")
    merchants = _with_categories(
        lookup_join(
            primary_names,
            _find_name_completions(nonempty_variants, primary_names),
            ["leading_name"],
            "left",
        )
        .join(
            variants.groupBy(*MERCHANT_KEY).agg(
                F.sum("spellings").alias("spelling_count")
            ),
            MERCHANT_KEY,
            "right",
        )
        .select(*MERCHANT_KEY, brand_name.alias("brand_name"), "spelling_count"),
        transactions,
    )
    merchants = materialize(_strip_partial_town_names(merchants, parsed_descriptors))
    candidates = merchants.groupBy(*_BRAND_KEY)
    candidates = candidates.agg(
        F.min("merchant_number").alias("brand_id"), F.count("*").alias("brand_size")
    )
    category_shares = candidates.groupBy("brand_name").agg(
        (F.max("brand_size") / F.sum("brand_size")).alias("share")
    )
    brands = lookup_join(
        candidates,
        category_shares.where(F.col("share") > MAX_CODE_CATEGORY_SHARE),
        ["brand_name"],
        "left_semi",
    )
    return lookup_join(merchants, brands, _BRAND_KEY, "left", match_nulls=True).select(
        *MERCHANT_KEY,
        F.coalesce("brand_id", "merchant_number").alias("brand_id"),
        *_BRAND_KEY,
        F.coalesce("brand_size", F.lit(1)).alias("brand_size"),
        "spelling_count",
    )


def _with_categories(merchants: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add `brand_category`, which disambiguates unrelated businesses that share a name."""
    category_counts = transactions.groupBy(*MERCHANT_KEY, "merchant_category").count()
    categories = most_frequent(
        category_counts, MERCHANT_KEY, "merchant_category", "count"
    )
    categorized = materialize(merchants.join(categories, MERCHANT_KEY, "left"))
    name_category_counts = categorized.groupBy(
        "brand_name", F.col("merchant_category").alias("usual_category")
    ).count()
    fallback_categories = most_frequent(
        name_category_counts, ["brand_name"], "usual_category", "count"
    )
    category = F.coalesce("merchant_category", "usual_category").alias("brand_category")
    return lookup_join(categorized, fallback_categories, ["brand_name"], "left").select(
        *merchants.columns, category
    )


def _parse_descriptors(descriptors: DataFrame) -> DataFrame:
    """Return each merchant's distinct descriptors with their `count`, parsed business `name` and `town`.

    The town is the last word before the state, or the longest suffix shared by descriptors with different first words.
    """
    descriptor_counts = (
        descriptors.where(has_merchant()).groupBy(*MERCHANT_KEY, "descriptor").count()
    )
    cleaned = F.regexp_replace(
        upper_without_accents(F.regexp_replace("descriptor", _STATE_OR_PHONE, "")),
        _PROCESSOR_PREFIX,
        "",
    )
    descriptor_counts = materialize(
        descriptor_counts.withColumn(
            "words", words(F.regexp_replace(cleaned, r"\s+(?=\S+\z)", " "))
        )
    )
    word_count = F.size("words")
    town_word_count = F.col("town_words")
    suffixes = descriptor_counts.withColumn(
        "town_words",
        F.explode_outer(F.when(word_count > 1, F.sequence(F.lit(1), word_count - 1))),
    )
    suffixes = suffixes.withColumn(
        "town", F.array_join(F.slice("words", -town_word_count, town_word_count), " ")
    )
    # Count two-character prefixes, since variants and truncated forms of a name share the same prefix.
    prefix_count = F.count_distinct(
        F.left(normalize_business_name(F.get("words", 0)), F.lit(2))
    ).alias("beginnings")
    towns = (
        suffixes.where(town_word_count > 1)
        .groupBy("town")
        .agg(prefix_count)
        .where("beginnings > 1")
    )
    candidates = lookup_join(suffixes, towns, ["town"], "left").where(
        "(town_words > 1) IS NOT TRUE OR beginnings IS NOT NULL"
    )
    name = normalize_business_name(
        F.array_join(
            F.slice("words", 1, word_count - F.zeroifnull(town_word_count)), " "
        )
    ).alias("name")
    longest_match = F.max(F.struct(town_word_count, name, "town")).alias("reading")
    return (
        candidates.groupBy(*MERCHANT_KEY, "descriptor", "count")
        .agg(longest_match)
        .select("*", "reading.*")
        .drop("reading")
    )


def _strip_partial_town_names(
    merchants: DataFrame, parsed_descriptors: DataFrame
) -> DataFrame:
    """Strip the last word of a name seen in only one town, if the rest is a full name in the same category elsewhere.

    Such a word is the start of a town name with no other known business, like the NEW in "STARCAFE NEW YORK NY".
    """
    towns_by_name = parsed_descriptors.groupBy("name").agg(
        F.min("town").alias("town"), F.count_distinct("town").alias("towns")
    )
    brand_towns = lookup_join(
        merchants.select(*_BRAND_KEY).distinct(),
        towns_by_name.toDF("brand_name", "town", "towns"),
        ["brand_name"],
    )
    single_town_brands = brand_towns.where("towns = 1").withColumn(
        "stem", F.regexp_extract("brand_name", r"(.+) \S+\z", 1)
    )
    stems = brand_towns.selectExpr(
        "brand_name AS stem",
        "brand_category",
        "town AS stem_town",
        "towns AS stem_towns",
    )
    stem_matches = lookup_join(
        single_town_brands, stems, ["stem", "brand_category"], match_nulls=True
    )
    stem_matches = stem_matches.where("stem_towns > 1 OR stem_town != town").select(
        *_BRAND_KEY, "stem"
    )
    with_stems = lookup_join(
        merchants, stem_matches, _BRAND_KEY, "left", match_nulls=True
    )
    return with_stems.withColumn("brand_name", F.coalesce("stem", "brand_name")).drop(
        "stem"
    )


def _count_name_variants(
    transactions: DataFrame, parsed_descriptors: DataFrame
) -> DataFrame:
    """Count total occurrences, raw spellings and full-descriptor occurrences per merchant and business name.

    A stored name is blanked if the merchant's descriptors show it is a processor prefix, like the SQ in "SQ *JOES CAFE".
    """
    name_counts = (
        transactions.where(has_merchant())
        .groupBy(*MERCHANT_KEY, "merchant_name")
        .count()
    )
    prefix = F.regexp_extract(F.upper("descriptor"), _DETACHED_PREFIX, 1).alias("name")
    prefixes = parsed_descriptors.select(
        *MERCHANT_KEY, prefix, F.lit("").alias("no_name")
    ).distinct()
    return (
        name_counts.withColumn("name", normalize_business_name(F.col("merchant_name")))
        .join(prefixes, [*MERCHANT_KEY, "name"], "left")
        .select(
            *MERCHANT_KEY,
            F.coalesce("no_name", "name").alias("name"),
            "count",
            F.lit(0).alias("whole"),
        )
        .union(
            parsed_descriptors.select(
                *MERCHANT_KEY, "name", "count", F.col("count").alias("whole")
            )
        )
        .groupBy(*MERCHANT_KEY, "name")
        .agg(
            F.sum("count").alias("uses"),
            F.sum("whole").alias("whole_uses"),
            F.count("*").alias("spellings"),
        )
    )


def _select_primary_names(variants: DataFrame) -> DataFrame:
    """Select each merchant's most frequent first word, expanded to the full name that recurs with it in descriptors."""
    recurring_count = F.when(F.col("whole_uses") > 1, F.col("whole_uses"))
    first_words = variants.groupBy(
        *MERCHANT_KEY, F.substring_index("name", " ", 1)
    ).agg(
        F.sum("uses").alias("word_uses"),
        F.max_by("name", F.struct(recurring_count, "uses", "name")).alias("full_name"),
    )
    primary_name = F.max_by("full_name", F.struct("word_uses", "full_name"))
    return first_words.groupBy(*MERCHANT_KEY).agg(primary_name.alias("leading_name"))


def _find_name_completions(variants: DataFrame, primary_names: DataFrame) -> DataFrame:
    """Map each truncated name to the longer primary name whose merchants account for most of its occurrences."""
    name_counts = (
        lookup_join(variants, primary_names, MERCHANT_KEY)
        .groupBy("name", "leading_name")
        .agg(F.sum("uses").alias("uses"))
    )
    return (
        name_counts.groupBy("name")
        .agg(
            F.max_by("leading_name", "uses").alias("completed_name"),
            (F.max("uses") / F.sum("uses")).alias("share"),
        )
        .where(
            (F.col("share") > 0.5) & F.col("completed_name").startswith(F.col("name"))
        )
        .select(F.col("name").alias("leading_name"), "completed_name")
    )
