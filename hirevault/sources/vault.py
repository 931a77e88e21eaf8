"""Storage-independent read access to the 14 core tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hirevault.operators.frames import union_all
from hirevault.schema import ENTITIES, LINKED_ENTITIES, VACANCY, Entity


class Vault(ABC):
    """Read interface to a warehouse or its export, used by marts, audits and models."""

    spark: SparkSession

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read a core table by name, using its declared schema."""

    def snapshot(self) -> Vault:
        """Return a point-in-time snapshot of the vault for consistent reads across tables."""
        return self

    def follow(self, name: str, callback: Callable[[], None]) -> None:
        """Register a callback to run after each core table change. No-op for immutable exports."""

    def hub(self, entity: Entity) -> DataFrame:
        """Read an entity's hub, which maps business keys to surrogate keys."""
        return self.read(entity.hub)

    def satellite(self, entity: Entity) -> DataFrame:
        """Read an entity's satellite, which holds its current attributes."""
        return self.read(entity.satellite)

    def link(self, entity: Entity) -> DataFrame:
        """Read the link table between vacancies and an entity."""
        return self.read(entity.link)

    def attributes(self, entity: Entity) -> DataFrame:
        """Read a satellite without its load metadata and audit columns."""
        return self.satellite(entity).selectExpr(
            entity.surrogate, *entity.attribute_names
        )

    def linked(self, entity: Entity, how: str = "inner") -> DataFrame:
        """Join links, including closed and duplicate ones, to the target entity's attributes."""
        return self.link(entity).join(self.attributes(entity), entity.surrogate, how)

    def keyed_satellite(self, entity: Entity) -> DataFrame:
        """Read a satellite with each row's ``external_id``, null where the hub row is missing."""
        keys_df = self.hub(entity).selectExpr(entity.surrogate, "external_id")
        return keys_df.hint("merge").join(
            self.satellite(entity), entity.surrogate, "right"
        )

    def keyed_link(self, entity: Entity) -> DataFrame:
        """Read a link table with both surrogate keys resolved to business keys."""
        links_df = self.link(entity)
        for hub_entity in (VACANCY, entity):
            keys_df = self.hub(hub_entity).selectExpr(
                hub_entity.surrogate, f"external_id AS {hub_entity.name}_key"
            )
            # The vacancy hub grows with the links, so avoid broadcasting it through the driver.
            keys_df = keys_df.hint("merge") if hub_entity is VACANCY else keys_df
            links_df = links_df.join(keys_df, hub_entity.surrogate, "left")
        return links_df.selectExpr(
            "link_id", "vacancy_key", f"{entity.name}_key", "date_from", "date_to"
        )

    def all_hubs(self) -> DataFrame:
        """Union all hubs, with the entity name as ``kind`` and the surrogate key as ``hub_id``."""
        return union_all(
            self.hub(entity).selectExpr(
                f"{entity.surrogate} AS hub_id",
                f"'{entity.name}' AS kind",
                "record_source",
                "load_date",
                "external_id",
            )
            for entity in ENTITIES
        )

    def all_links(self) -> DataFrame:
        """Union all links, with the target entity as ``kind`` and its id as ``target_id``."""
        return union_all(
            self.link(entity).selectExpr(
                "link_id",
                f"'{entity.name}' AS kind",
                "vacancy_id",
                f"{entity.surrogate} AS target_id",
                "date_from",
                "date_to",
            )
            for entity in LINKED_ENTITIES
        )


def filter_links_by_kind(links_df: DataFrame, entity: Entity) -> DataFrame:
    """Extract one entity's link table from the union of all links."""
    return links_df.filter(f"kind = '{entity.name}'").selectExpr(
        "link_id",
        "vacancy_id",
        f"target_id AS {entity.surrogate}",
        "date_from",
        "date_to",
    )
