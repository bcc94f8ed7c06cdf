"""Immutable per-business configuration: sponsor tax ids, product rules and optional measures.

Rules are read from the session that owns the job or DataFrame and passed explicitly to the column expressions. This
lets sessions in the same application report on different businesses concurrently, and means that a streaming query
keeps the rules it was started with.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase
from typing import NamedTuple

from pyspark.sql import SparkSession

from marginbook import settings
from marginbook.business import CODE_COLUMNS


class BasicProduct(NamedTuple):
    """The default product for rows without one, and the subproduct that implies its family."""

    family: str
    variant: str
    subproduct: str


class ProductRenumbering(NamedTuple):
    """A mapping from a raw key to a new variant, effective from ``first_period``."""

    raw_key: str
    first_period: int
    variant: str


@dataclass(frozen=True)
class BusinessRules:
    """The rules for a single business.

    Attributes:
        sponsor_tax_ids: Tax ids under which the subsidiary's transactions are duplicated in the acquirer's data.
        fixed_products: Product key overrides by tax id, for legal entities whose rows all map to a single product.
        acquirer_basic: The default product for all sources except the subsidiary.
        subsidiary_basic: The default product for the subsidiary.
        generic_subproducts: Placeholder subproduct codes that refer to the product itself.
        renumberings: Effective-dated variant changes.
        absent_measures: Names or glob patterns of measures that default to null if missing from a table or file.
        loose_codes: Code columns matched ignoring case and trailing spaces. They are uppercased on read.
    """

    sponsor_tax_ids: tuple[str, ...]
    fixed_products: Mapping[str, str]
    acquirer_basic: BasicProduct
    subsidiary_basic: BasicProduct
    generic_subproducts: tuple[str, ...]
    renumberings: tuple[ProductRenumbering, ...]
    absent_measures: tuple[str, ...]
    loose_codes: tuple[str, ...]

    @classmethod
    def of(
        cls, spark: SparkSession, overrides: Mapping[str, str] | None = None
    ) -> "BusinessRules":
        """Build the rules from the session's current configuration, applying any ``overrides``."""
        current = {
            name: spark.conf.get(name, default)
            for name, default in settings.BUSINESS_DEFAULTS.items()
        }
        return cls.parse({**current, **(overrides or {})})

    @classmethod
    def parse(cls, overrides: Mapping[str, str]) -> "BusinessRules":
        """Parse the defaults plus ``overrides``, each a comma-separated list. Raise ``ValueError`` if malformed."""

        def get_entries(name: str) -> tuple[str, ...]:
            entries = overrides.get(name, settings.BUSINESS_DEFAULTS[name]).split(",")
            return tuple(entry.strip() for entry in entries if entry.strip())

        def parse_entries(name: str, pattern: str) -> list[tuple[str, ...]]:
            matches = {
                entry: re.fullmatch(pattern, entry) for entry in get_entries(name)
            }
            if malformed := [entry for entry, match in matches.items() if not match]:
                raise ValueError(
                    f"{name} has malformed entries: {', '.join(malformed)}"
                )
            return [match.groups() for match in matches.values()]

        def parse_basic_product(name: str) -> BasicProduct:
            if len(parts := get_entries(name)) != len(BasicProduct._fields):
                raise ValueError(f"{name} must be FAMILY,VARIANT,SUBPRODUCT")
            return BasicProduct(*parts)

        if not set(loose_codes := get_entries(settings.LOOSE_CODES)) <= set(
            CODE_COLUMNS
        ):
            raise ValueError(
                f"{settings.LOOSE_CODES} may name only {', '.join(CODE_COLUMNS)}"
            )
        renumbered = parse_entries(
            settings.RENUMBERED_PRODUCTS, r"(.+)@([0-9]{6})=(.+)"
        )
        return cls(
            sponsor_tax_ids=get_entries(settings.SPONSOR_TAX_IDS),
            fixed_products=dict(
                reversed(parse_entries(settings.FIXED_PRODUCTS, "(.+)=(.+)"))
            ),
            acquirer_basic=parse_basic_product(settings.ACQUIRER_BASIC),
            subsidiary_basic=parse_basic_product(settings.SUBSIDIARY_BASIC),
            generic_subproducts=get_entries(settings.GENERIC_SUBPRODUCTS),
            renumberings=tuple(
                ProductRenumbering(key, int(since), variant)
                for key, since, variant in renumbered
            ),
            absent_measures=get_entries(settings.ABSENT_MEASURES),
            loose_codes=loose_codes,
        )

    def without_each_exception(self) -> dict[str, "BusinessRules"]:
        """Return named leave-one-out rule sets: one per sponsor, fixed product, generic subproduct and renumbering."""

        def omit(entries: tuple, excluded: object) -> tuple:
            return tuple(entry for entry in entries if entry != excluded)

        changes = {}
        for tax_id in self.sponsor_tax_ids:
            changes[f"sponsor {tax_id}"] = {
                "sponsor_tax_ids": omit(self.sponsor_tax_ids, tax_id)
            }
        for item in (fixed_products := tuple(self.fixed_products.items())):
            changes[f"fixed product {'='.join(item)}"] = {
                "fixed_products": dict(omit(fixed_products, item))
            }
        for code in self.generic_subproducts:
            changes[f"generic subproduct {code}"] = {
                "generic_subproducts": omit(self.generic_subproducts, code)
            }
        for rule in self.renumberings:
            changes["renumbering {}@{}={}".format(*rule)] = {
                "renumberings": omit(self.renumberings, rule)
            }
        return {
            f"without {name}": replace(self, **fields)
            for name, fields in changes.items()
        }

    def may_lack(self, measure: str) -> bool:
        """Return whether the measure matches ``absent_measures`` and is therefore allowed to be missing."""
        return any(fnmatchcase(measure, pattern) for pattern in self.absent_measures)
