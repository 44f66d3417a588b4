"""The register of schemes and their providers.

`entities` is the union of the register's entity tables and `appointments` links schemes to providers by surrogate key.
The register is maintained manually: codes can be null or duplicated, and any foreign key can be orphaned. Duplicate
codes resolve to the row with the lowest entity_key.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemewatch.operators.ranking import first_row
from schemewatch.operators.skew import salted_join

SCHEME = "scheme"
SCHEME_TYPE = "scheme_type"
TRUSTEE = "trustee"
CUSTODIAN = "custodian"
FUND_MANAGER = "fund_manager"
PROVIDER_KINDS = (TRUSTEE, CUSTODIAN, FUND_MANAGER)

# In order of lookup precedence.
FILER_KINDS = (SCHEME, *PROVIDER_KINDS)

ENTITY_SCHEMA = (
    "entity_key bigint, entity_kind string, entity_code string, entity_name string, scheme_type_key bigint, "
    "tier_type int"
)
APPOINTMENT_SCHEMA = "scheme_key bigint, provider_key bigint, is_active boolean"


@dataclass(frozen=True)
class Register:
    entities: DataFrame
    appointments: DataFrame

    def _of_kind(self, *kinds: str) -> DataFrame:
        return self.entities.where(F.col("entity_kind").isin(*kinds))

    def _coded(self, *kinds: str) -> DataFrame:
        return (
            self._of_kind(*kinds)
            .where("entity_code IS NOT NULL")
            .withColumnRenamed("entity_code", "entity_id")
        )

    def _appointed(self, providers: DataFrame) -> DataFrame:
        """Join providers to active appointments on provider_key, giving one row per provider and scheme_key."""
        active_appointments = (
            self.appointments.where("is_active")
            .select("scheme_key", "provider_key")
            .distinct()
        )
        return salted_join(
            active_appointments, providers, ["provider_key"], by="scheme_key"
        )

    def codes(self, kind: str) -> DataFrame:
        """Return the distinct codes registered under an entity kind, as entity_id."""
        return self._coded(kind).select("entity_id").distinct()

    def registered(self, kind: str) -> DataFrame:
        """Return entity_id, entity_key, entity_name and scheme_type_key for an entity kind, deduplicated by code."""
        entities = self._coded(kind).select(
            "entity_id", "entity_key", "entity_name", "scheme_type_key"
        )
        return first_row(entities, ["entity_id"], ["entity_key"])

    def scheme_types(self) -> DataFrame:
        return self._of_kind(SCHEME_TYPE).selectExpr(
            "entity_key AS scheme_type_key",
            "entity_code AS scheme_type_code",
            "tier_type",
        )

    def schemes(self) -> DataFrame:
        """Return registered schemes with scheme_type_code and tier_type. An unknown type uses its key as the code."""
        types = self.scheme_types().withColumn("known_type", F.lit(True))
        code = F.when(F.col("known_type"), F.col("scheme_type_code")).otherwise(
            F.col("scheme_type_key").cast("string")
        )
        joined = salted_join(
            self.registered(SCHEME), types, ["scheme_type_key"], "entity_key", "left"
        )
        return joined.withColumn("scheme_type_code", code).drop("known_type")

    def with_providers(self, schemes: DataFrame) -> DataFrame:
        """Add trustee_id, custodian_id and fund_manager_id, using the active provider with the lowest key per role."""
        providers = self._of_kind(*PROVIDER_KINDS).withColumnRenamed(
            "entity_key", "provider_key"
        )
        role_aggs = (
            F.min_by(
                "entity_code",
                F.when(F.col("entity_kind") == kind, F.col("provider_key")),
            ).alias(f"{kind}_id")
            for kind in PROVIDER_KINDS
        )
        scheme_providers = (
            self._appointed(providers)
            .groupBy(F.col("scheme_key").alias("entity_key"))
            .agg(*role_aggs)
        )
        return schemes.join(scheme_providers, "entity_key", "left")

    def managed_schemes(self) -> DataFrame:
        """Return the distinct (trustee_id, scheme_id) pairs linked by an active appointment."""
        trustees = self._coded(TRUSTEE).selectExpr(
            "entity_key AS provider_key", "entity_id AS trustee_id"
        )
        schemes = self._coded(SCHEME).selectExpr(
            "entity_key AS scheme_key", "entity_id AS scheme_id"
        )
        trustee_schemes = salted_join(
            self._appointed(trustees), schemes, ["scheme_key"], by="provider_key"
        )
        return trustee_schemes.select("trustee_id", "scheme_id").distinct()

    def filers(self) -> DataFrame:
        """Return one row per entity_id that returns may reference, with its entity_kind and a may_file flag.

        To file, a scheme only needs to be registered; a provider must hold an active appointment. If a code is
        registered under several kinds, the first in FILER_KINDS takes precedence.
        """
        appointed = self.appointments.where("is_active").selectExpr(
            "provider_key AS entity_key", "true AS appointed"
        )
        entities = self._coded(*FILER_KINDS).join(
            appointed.distinct(), "entity_key", "left"
        )
        ranked = entities.select(
            "entity_id",
            "entity_kind",
            F.array_position(F.lit(list(FILER_KINDS)), F.col("entity_kind")).alias(
                "priority"
            ),
            ((F.col("entity_kind") != SCHEME) & F.col("appointed").isNull()).alias(
                "barred"
            ),
        )
        deduplicated = first_row(ranked, ["entity_id"], ["priority", "barred"])
        return deduplicated.select(
            "entity_id", "entity_kind", (~F.col("barred")).alias("may_file")
        )
