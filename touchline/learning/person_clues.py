"""Extract and normalize person names and identifiers for record linkage."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    sequence,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from touchline import codes
from touchline.functions.text import is_code
from touchline.operators.frames import union_all
from touchline.operators.joins import join_skewed
from touchline.sources.tables import Tables

ADDRESS = "address"
PHONE = "phone"
ORGANIZATION = "organization"
# Identifiers that match on these columns differ at most in an email's punctuation or +tag.
FUZZY_MATCH_COLUMNS = ["kind", "letters", "rest"]

# Phone numbers with this many digits and no plus sign are treated as domestic.
_NATIONAL_DIGITS, _COUNTRY_CODE = 10, "1"
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x250))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
} | {"ø": "o", "đ": "d", "ł": "l"}


def person_names(tables: Tables) -> DataFrame:
    """Return each person's `id` with `first` and `last` name structs.

    `letters` is the normalized name, empty if missing. `bearers` counts the people with that name.
    """
    name_parts = ("first", "last")
    normalized_columns = [
        _normalize_name(f"{part}_name").alias(part) for part in name_parts
    ]
    result_df = names_df = tables.persons.select(
        col("person_id").alias("id"), *normalized_columns
    )
    for part in name_parts:
        with_counts_df = join_skewed(
            result_df, names_df.groupBy(part).agg(count("*").alias("bearers")), part
        )
        name_struct = struct(col(part).alias("letters"), "bearers")
        result_df = with_counts_df.withColumn(part, name_struct).drop("bearers")
    return result_df.select("id", *name_parts)


def person_identifiers(tables: Tables) -> DataFrame:
    """Return the distinct email addresses, logins, phone numbers and organizations for each `id`.

    `clue` is the full normalized identifier. For an email address, `letters` holds the letters of
    the local part and `rest` holds its digits plus the domain; other identifiers are stored
    entirely in `rest`. `others` counts the other people who match on FUZZY_MATCH_COLUMNS.
    Placeholders such as "n/a" are dropped.
    """
    contacts_df = tables.contact_methods
    emails_df = contacts_df.where(
        is_code("contact_type_id", *codes.EMAIL_CONTACT_TYPES)
    )
    phones_df = contacts_df.where(
        is_code("contact_type_id", *codes.PHONE_CONTACT_TYPES)
    )
    sources = [
        (emails_df, ADDRESS, _normalize_email("contact_value")),
        (tables.accounts, ADDRESS, _normalize_email("login_user_name")),
        (phones_df, PHONE, _normalize_phone_number("contact_value")),
        (tables.org_members, ORGANIZATION, col("org_id").cast("string")),
    ]
    identifiers_df = union_all(
        df.select("person_id", lit(kind), identifier).toDF("id", "kind", "clue")
        for df, kind, identifier in sources
    )
    local_part = regexp_extract("clue", "^.[^+@]*", 0)
    domain = substring_index("clue", "@", -1)
    letters = regexp_replace(local_part, r"\P{L}", "")
    digits_and_domain = concat(regexp_replace(local_part, r"\D", ""), lit("@"), domain)
    is_address = col("kind") == ADDRESS
    identifiers_df = (
        identifiers_df.dropna()
        .distinct()
        .withColumn("letters", when(is_address, letters).otherwise(""))
        .withColumn("rest", when(is_address, digits_and_domain).otherwise(col("clue")))
    )
    counts_df = identifiers_df.groupBy(*FUZZY_MATCH_COLUMNS).agg(
        (count_distinct("id") - 1).alias("others")
    )
    return join_skewed(identifiers_df, counts_df, FUZZY_MATCH_COLUMNS)


def deletion_variant_hashes(text: Column) -> Column:
    """Return the hashes of a string and each of its single-character deletion variants.

    Strings that differ by one insertion, deletion, substitution or transposition share a hash.
    """
    return array_distinct(
        transform(
            sequence(lit(0), length(text)),
            lambda prefix_len: xxhash64(
                concat(left(text, prefix_len), substr(text, prefix_len + 2))
            ),
        )
    )


def _normalize_name(column: str) -> Column:
    letters = regexp_replace(lower(coalesce(column, lit(""))), r"\P{L}", "")
    unaccented = translate(
        letters, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    return when(octet_length(column) == length(column), letters).otherwise(unaccented)


def _normalize_email(column: str) -> Column:
    return when(col(column).contains("@"), lower(trim(column)))


def _normalize_phone_number(column: str) -> Column:
    """Normalize a phone number to digits, including the country code and dropping any extension."""
    digits = regexp_replace(lower(column), r"(?s)(?<=\d)\W*(,|ext|x).*|\D", "")
    is_national = (length(digits) == _NATIONAL_DIGITS) & ~col(column).contains("+")
    return when(is_national, concat(lit(_COUNTRY_CODE), digits)).when(
        digits != "", digits
    )
