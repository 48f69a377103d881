"""Detect and repair holder names whose first and last names are swapped.

No reference list of names is needed. Most records are ordered correctly, and an email address such as `jdoe@`
identifies the family name. From these, the job learns the given-name log odds of each word and suffix, then
scores every name with naive Bayes. Estimates are leave-one-out: an account is never evidence for its own words.

A candidate parse consists of a split position and the choice of which part is the given name. Feed lines have two
name fields, which determine the position. For stored names, every position is evaluated.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.text import words
from cardsieve.loading.feeds import ACCOUNT_FEED
from cardsieve.operators.joins import lookup_join
from cardsieve.operators.keys import last_per_key
from cardsieve.schemas import ACCOUNT_KEY, LOAD_ORDER
from cardsieve.sources.scratch import materialize

# The name order implied by an email address is assumed to be correct 99.9% of the time.
EMAIL_LOG_ODDS = math.log(999)

# Additive smoothing: the pseudocount added to each feature's given-name and family-name counts.
SMOOTHING = 0.5


def repair_name_order(accounts: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """Return each account's latest `name` with its `ordered_name`, `swapped` flag and `swap_probability`.

    The probability is null for names with fewer than two words, which cannot be swapped.
    """
    columns = [*ACCOUNT_KEY, "name", "email_address"]
    stated_split = F.size(words(F.col("first_name"))).alias("stated_split")
    records = ACCOUNT_FEED.split(
        valid_lines.select(F.struct(*columns).alias("row"), *LOAD_ORDER, "line")
    )
    records = records.select("row.*", *LOAD_ORDER, stated_split).unionByName(
        accounts.select(*columns), True
    )
    records = records.withColumn("words", words(F.lower("name"))).withColumn(
        "splits", _candidate_splits()
    )
    email_signal = F.signum(
        F.aggregate("splits", F.lit(0), lambda acc, split: acc + split["email_says"])
    )
    records = materialize(
        records.withColumn("email_says", F.zeroifnull(email_signal)).drop(
            "email_address"
        )
    )
    latest = materialize(last_per_key(records, ACCOUNT_KEY, LOAD_ORDER))

    signal = F.col("email_says")
    swapped_count, ordered_count = latest.agg(
        F.count_if(signal > 0), F.count_if(signal < 0)
    ).first()
    scored = latest.join(
        _compute_word_log_odds(records, latest), ACCOUNT_KEY, "left"
    ).withColumns(
        {"as_stored": _best_split(turned=False), "turned": _best_split(turned=True)}
    )
    # A name with more than two words may be a company name, which contains no given name.
    stored_score = F.greatest("as_stored.score", F.when(F.size("words") > 2, 0.0))
    log_odds = (
        F.col("turned.score")
        - stored_score
        + math.log((swapped_count + 1) / (ordered_count + 3))
    )
    is_swapped = F.coalesce(log_odds > 0, F.lit(False))
    head, tail = _parts(words(F.col("name")), F.col("turned.place"))
    return scored.select(
        *ACCOUNT_KEY,
        "name",
        F.when(is_swapped, F.array_join(F.concat(tail, head), " "))
        .otherwise(F.col("name"))
        .alias("ordered_name"),
        is_swapped.alias("swapped"),
        F.round(1 / (1 + F.exp(-log_odds)), 6).alias("swap_probability"),
    )


def _candidate_splits() -> Column:
    """Return the candidate split positions (`place`) in `words`, each with its email swap signal."""
    max_split = F.size("words") - 1
    stated_split = F.col("stated_split")
    positions = F.when(stated_split.between(1, max_split), F.array(stated_split)).when(
        max_split > 0, F.sequence(F.lit(1), max_split)
    )
    return F.transform(
        positions,
        lambda pos: F.struct(
            pos.alias("place"), _email_swap_signal(pos).alias("email_says")
        ),
    )


def _best_split(turned: bool) -> Column:
    """Return the best split's `score` and `place`, with the given name last if `turned` and first otherwise."""

    def score_split(split: Column) -> Column:
        given_log_odds = _parts(F.col("for_given_name"), split["place"])[turned]
        email_agrees = (split["email_says"] == (1 if turned else -1)).cast("double")
        score = F.aggregate(
            given_log_odds, email_agrees * EMAIL_LOG_ODDS, lambda acc, x: acc + x
        )
        # Break ties in favor of the shortest given name.
        return F.struct(
            score.alias("score"), -F.size(given_log_odds), split["place"].alias("place")
        )

    return F.array_max(F.transform("splits", score_split))


def _compute_word_log_odds(records: DataFrame, latest: DataFrame) -> DataFrame:
    """Compute the leave-one-out log odds that each word in an account's name is a given name.

    Only the first and last words of a name are counted, since their labels do not depend on the split position.
    Names with more than two words may be company names, so they count only if the email address implies an order.
    """
    is_first = F.col("position") == 0
    own_vote = F.avg((is_first != (F.col("email_says") > 0)).cast("int")).alias(
        "own_vote"
    )
    training = records.where("size(words) = 2 OR email_says != 0")
    boundary_words = _extract_word_features(training).where(
        is_first | (F.col("position") == F.size("words") - 1)
    )
    account_votes = materialize(
        boundary_words.groupBy(*ACCOUNT_KEY, "clue").agg(own_vote)
    )
    vote_totals = account_votes.groupBy("clue").agg(
        F.sum("own_vote").alias("given_votes"), F.count("*").alias("voters")
    )
    given_count = F.zeroifnull("given_votes") - F.zeroifnull("own_vote")
    family_count = (
        F.zeroifnull("voters") - F.isnotnull("own_vote").cast("int") - given_count
    )
    return (
        lookup_join(
            _extract_word_features(latest).join(
                account_votes, [*ACCOUNT_KEY, "clue"], "left"
            ),
            vote_totals,
            ["clue"],
            "left",
        )
        .groupBy(*ACCOUNT_KEY, "position")
        .agg(
            F.sum(F.log((given_count + SMOOTHING) / (family_count + SMOOTHING))).alias(
                "odds"
            )
        )
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "odds")))["odds"].alias(
                "for_given_name"
            )
        )
    )


def _extract_word_features(records: DataFrame) -> DataFrame:
    """Extract two features per word of a multi-word name: the word itself, and its suffix plus the word length."""
    word = F.col("word")
    features = F.array(word, F.concat_ws(" ", F.right(word, F.lit(2)), F.length(word)))
    exploded = records.where(F.size("words") > 1).select(
        "*", F.posexplode("words").alias("position", "word")
    )
    return exploded.select(
        *ACCOUNT_KEY,
        "email_says",
        "words",
        "position",
        F.explode(features).alias("clue"),
    )


def _email_swap_signal(split_position: Column) -> Column:
    """Return 1 if the email address implies a swap at this split, -1 if it confirms the order, and 0 otherwise."""
    first, second = (
        F.array_join(part, "") for part in _parts(F.col("words"), split_position)
    )
    email = F.translate(F.lower(F.trim("email_address")), "._-", "")

    def matches_email(given: Column, family: Column) -> Column:
        initial = F.left(given, F.lit(1))
        is_match = email.startswith(F.concat(initial, family)) | email.startswith(
            F.concat(given, family)
        )
        return F.when(is_match, 1).otherwise(0)

    return matches_email(second, first) - matches_email(first, second)


def _parts(items: Column, split_position: Column) -> tuple[Column, Column]:
    return F.slice(items, 1, split_position), F.slice(
        items, split_position + 1, F.size(items)
    )
