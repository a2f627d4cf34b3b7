"""Column expressions to derive, mask and pseudonymize email addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    lit,
    replace,
    sha2,
    substring_index,
    when,
)

from logloom.functions.text import lower

MASK = "***"


def default_email(name: Column | str, domain: str = "example.com") -> Column:
    """Build a new customer's default address from the lowercased name, replacing spaces with dots."""
    return concat(replace(lower(name), lit(" "), lit(".")), lit(f"@{domain}"))


def masked_email(email: Column | str) -> Column:
    """Mask everything before the last ``@``, or the entire string if it has no ``@``."""
    domain = substring_index(email, "@", -1)
    return when(contains(email, lit("@")), concat(lit(f"{MASK}@"), domain)).otherwise(
        MASK
    )


def email_token(email: Column | str, secret: str = "") -> Column:
    """Hash an address into a stable pseudonymous join key. Without a secret, it is open to dictionary attacks."""
    inner_hash = sha2(concat(lit(f"{secret}:"), email), 256)
    return sha2(concat(lit(f"{secret}:"), inner_hash), 256)
