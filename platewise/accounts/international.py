"""Account keys for internationalized email addresses (RFC 6531 and UTS #46).

The same address can be written with composed or decomposed characters, and its domain in Unicode,
Punycode, uppercase or full-width forms. The key is normalized to NFC with a Unicode domain.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    substring_index,
    when,
)

from platewise.functions.core import with_pushdown_barrier
from platewise.functions.emails import (
    MAILBOX_PUNCTUATION,
    extract_address,
    canonical_mailbox,
    is_mail_domain,
)

try:
    import idna
except ImportError:
    idna = None

_ATOM = rf"[a-zA-Z0-9\P{{ASCII}}{MAILBOX_PUNCTUATION}]++"
_MAILBOX = rf"(?s)\A(?=.{{1,64}}\z){_ATOM}(?:\.{_ATOM})*+\z"
_NEEDS_MAPPING = r"[^\x00-\x7f]|@(?:.*\.)?[^.]{2}--"
_MAX_ADDRESS_BYTES = 254
_MAX_DOMAIN_CHARS = 253
# The Unicode categories of visible characters: letters, marks, numbers, punctuation and symbols.
_VISIBLE_CATEGORIES = "LMNPS"


def with_international_keys(raw_emails: DataFrame, key: str = "email") -> DataFrame:
    """Add the account `key` and `ascii_domain` for each `raw_email`, or a validation `error` if it is invalid.

    The mailbox must be valid both before and after NFC normalization. Spark has no Unicode normalization
    or IDNA support, so addresses that need them go through a Python UDF.
    """
    address = col("address")
    mailbox = col("mailbox")
    lowercase_domain = lower(substring_index(address, "@", -1))
    needs_mapping = address.rlike(_NEEDS_MAPPING)
    parsed = (
        raw_emails.withColumn(
            "address", with_pushdown_barrier(extract_address(col("raw_email")))
        )
        .withColumn("mapped", _map_address(when(needs_mapping, address)))
        .withColumns(
            {
                "mailbox": canonical_mailbox(
                    when(needs_mapping, col("mapped.composed")).otherwise(address)
                ),
                "domain": when(needs_mapping, col("mapped.domain")).otherwise(
                    lowercase_domain
                ),
                "ascii_domain": when(
                    needs_mapping, col("mapped.ascii_domain")
                ).otherwise(lowercase_domain),
            }
        )
    )
    is_valid_mailbox = mailbox.rlike(_MAILBOX) & substring_index(address, "@", 1).rlike(
        _MAILBOX
    )
    is_valid_domain = is_mail_domain(col("ascii_domain")) & (
        length("ascii_domain") <= _MAX_DOMAIN_CHARS
    )
    n_bytes = (
        octet_length(mailbox)
        + 1
        + greatest(octet_length("domain"), octet_length("ascii_domain"))
    )
    error = (
        when(~regexp_count(address, lit("@")).eqNullSafe(1), "not_an_address")
        .when(~is_valid_mailbox.eqNullSafe(True), "bad_mailbox")
        .when(~is_valid_domain.eqNullSafe(True), "bad_domain")
        .when(greatest(n_bytes, octet_length(address)) > _MAX_ADDRESS_BYTES, "too_long")
    )
    is_valid = col("error").isNull()
    return parsed.withColumn("error", error).select(
        *raw_emails.columns,
        when(is_valid, concat_ws("@", mailbox, "domain")).alias(key),
        when(is_valid, col("ascii_domain")).alias("ascii_domain"),
        "error",
    )


def _map_address(address: Column) -> Column:
    """Return a struct of `composed` (the NFC mailbox plus "@"), `domain` and `ascii_domain`, each null if invalid."""
    if idna is None:
        raise ImportError("International addresses need the package idna.")
    result_type = pa.struct(
        [(name, pa.string()) for name in ("composed", "domain", "ascii_domain")]
    )

    def is_visible(text: str) -> bool:
        return all(
            unicodedata.category(char)[0] in _VISIBLE_CATEGORIES for char in text
        )

    def normalize_mailbox(mailbox: str) -> str | None:
        forms = mailbox, unicodedata.normalize("NFC", mailbox)
        is_valid = all(
            form and is_visible(form) and unicodedata.category(form[0])[0] != "M"
            for form in forms
        )
        return f"{forms[1]}@" if is_valid else None

    def normalize_domain(domain: str) -> tuple[str | None, str | None]:
        try:
            encoded = idna.encode(domain, uts46=True)
            return (
                (idna.decode(encoded), encoded.decode())
                if is_visible(domain)
                else (None, None)
            )
        except ValueError:
            return None, None

    @arrow_udf("composed string, domain string, ascii_domain string")
    def normalize_address_udf(texts: pa.Array) -> pa.Array:
        dict_encoded = texts.dictionary_encode()
        parts = [
            text.rpartition("@")[::2] for text in dict_encoded.dictionary.to_pylist()
        ]
        domains = {
            domain: normalize_domain(domain)
            for domain in {domain for _, domain in parts}
        }
        normalized = pa.array(
            [
                (normalize_mailbox(mailbox), *domains[domain])
                for mailbox, domain in parts
            ],
            result_type,
        )
        return normalized.take(dict_encoded.indices)

    return normalize_address_udf(address)
