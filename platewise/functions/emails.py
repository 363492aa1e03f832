"""Validation and normalization of email addresses for use as account keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_replace,
    substring_index,
    when,
)

from platewise.functions.core import let
from platewise.functions.text import strip

# Mailbox names that RFC 2142 makes case-insensitive.
ROLE_MAILBOXES = (
    "abuse ftp hostmaster info marketing news noc postmaster sales security support usenet uucp webmaster www"
).split()
# Special-use top-level domains that cannot receive mail.
RESERVED_DOMAINS = "arpa invalid local localhost onion test".split()
# The punctuation that RFC 5322 allows in an unquoted local part.
MAILBOX_PUNCTUATION = "!#$%&'*+/=?^_`{|}~-"

_ATOM = rf"[\p{{L}}\p{{Nd}}{MAILBOX_PUNCTUATION}]++"
_LABEL = r"(?!-)[a-z0-9-]{1,63}+(?<!-)"
_DOMAIN = rf"(?:{_LABEL}\.)++(?!(?:{'|'.join(RESERVED_DOMAINS)})\z){_LABEL}(?<=[a-z])"
_ADDRESS = rf"(?i)\A(?=.{{1,254}}\z)(?=[^@]{{1,64}}@){_ATOM}(?:\.{_ATOM})*+@{_DOMAIN}\z"
_ROLE_ADDRESS = rf"(?i)\A(?:{'|'.join(ROLE_MAILBOXES)})@"
_NAMED_ADDRESS = r'\A(?:"[^"]*+")?[^<>]*+<([^<>]*+)>\z'


def extract_address(text: Column) -> Column:
    """Extract the bare address, removing surrounding whitespace and any `Name <...>` wrapper."""
    return strip(regexp_replace(strip(text), _NAMED_ADDRESS, "$1"))


def is_mail_domain(ascii_domain: Column) -> Column:
    """Return whether an ASCII domain has two or more valid labels and a non-reserved top-level domain."""
    return ascii_domain.rlike(rf"(?i)\A{_DOMAIN}\z")


def canonical_mailbox(address: Column) -> Column:
    """Return the local part of an address, preserving case unless it is a role name such as postmaster."""
    mailbox = substring_index(address, "@", 1)
    return when(address.rlike(_ROLE_ADDRESS), lower(mailbox)).otherwise(mailbox)


def normalize_email(text: Column) -> Column:
    """Normalize an email address to an account key with a lowercase domain. Return null if it is invalid."""

    def canonicalize(address: Column) -> Column:
        domain = lower(substring_index(address, "@", -1))
        return when(
            address.rlike(_ADDRESS),
            concat(canonical_mailbox(address), lit("@"), domain),
        )

    return let(extract_address(text), canonicalize)
