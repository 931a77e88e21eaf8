"""The warehouse's data model: five entities and the schema of every table.

Each entity has a hub (business key to surrogate key) and a satellite (current attributes). Every
entity except vacancy also has a link table that relates it to vacancies over a validity period.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from hirevault.functions.keys import id_key, salary_key

AMOUNT = DecimalType(18, 2)
BIGINT = LongType()
DAY = DateType()
DOUBLE = DoubleType()
FLAG = BooleanType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()


def required(**types: DataType) -> list[StructField]:
    """Build non-nullable fields from column names and types."""
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in types.items()
    ]


def optional(**types: DataType) -> list[StructField]:
    """Build nullable fields from column names and types."""
    return [StructField(name, data_type) for name, data_type in types.items()]


@dataclass(frozen=True, eq=False)
class Entity:
    """A Data Vault business entity. ``business_key`` is a SQL expression over stage columns."""

    name: str
    business_key: str
    attributes: list[StructField]

    @property
    def surrogate(self) -> str:
        return f"{self.name}_id"

    @property
    def attribute_names(self) -> list[str]:
        return [field.name for field in self.attributes]

    @property
    def hub(self) -> str:
        return f"hub_{self.name}"

    @property
    def satellite(self) -> str:
        return f"sat_{self.name}"

    @property
    def link(self) -> str:
        return f"link_vacancy_{self.name}"


VACANCY = Entity(
    "vacancy",
    id_key("id"),
    optional(
        vacancy_name=TEXT,
        published_at=TIME,
        is_archive=FLAG,
        is_open=FLAG,
        type=TEXT,
        grade=TEXT,
    ),
)
EMPLOYER = Entity(
    "employer",
    id_key("employer_id"),
    optional(employer_name=TEXT, is_accredited_it_employer=FLAG),
)
EXPERIENCE = Entity("experience", "experience_id", optional(experience_name=TEXT))
AREA = Entity("area", id_key("area_id"), optional(area_name=TEXT))
SALARY = Entity(
    "salary",
    salary_key(),
    optional(salary_from=AMOUNT, salary_to=AMOUNT, salary_currency=TEXT, is_gross=FLAG),
)

LINKED_ENTITIES = (EMPLOYER, EXPERIENCE, AREA, SALARY)
ENTITIES = (VACANCY, *LINKED_ENTITIES)

HUBS = {entity.hub: entity for entity in ENTITIES}
SATELLITES = {entity.satellite: entity for entity in ENTITIES}
LINKS = {entity.link: entity for entity in LINKED_ENTITIES}


def _hub_schema(entity: Entity) -> StructType:
    key_fields = required(**{entity.surrogate: BIGINT})
    return StructType(
        key_fields + required(record_source=TEXT, load_date=TIME, external_id=TEXT)
    )


def _satellite_schema(entity: Entity) -> StructType:
    required_fields = required(
        **{entity.surrogate: BIGINT}, record_source=TEXT, load_date=TIME
    )
    audit_fields = optional(created_at=TIME, updated_at=TIME, deleted_at=TIME)
    return StructType(required_fields + entity.attributes + audit_fields)


def _link_schema(entity: Entity) -> StructType:
    key_fields = required(
        link_id=BIGINT, vacancy_id=BIGINT, **{entity.surrogate: BIGINT}
    )
    return StructType(key_fields + required(date_from=TIME) + optional(date_to=TIME))


# Schemas of the 14 core tables. The first column of each is its primary key.
CORE_SCHEMAS = {
    **{name: _hub_schema(entity) for name, entity in HUBS.items()},
    **{name: _satellite_schema(entity) for name, entity in SATELLITES.items()},
    **{name: _link_schema(entity) for name, entity in LINKS.items()},
}
CORE_TABLES = tuple(CORE_SCHEMAS)

PAGE_SCHEMA = StructType(
    required(
        page_id=BIGINT,
        run_at=TIME,
        search_id=BIGINT,
        search_text=TEXT,
        page_no=INT,
        landed_at=TIME,
    )
    + optional(body=TEXT)
)
STAGE_SCHEMA = StructType(
    optional(
        id=BIGINT,
        vacancy_name=TEXT,
        published_at=TIME,
        is_archive=FLAG,
        is_open=FLAG,
        employer_id=BIGINT,
        employer_name=TEXT,
        is_accredited_it_employer=FLAG,
        experience_id=TEXT,
        experience_name=TEXT,
        area_id=BIGINT,
        area_name=TEXT,
        salary_from=AMOUNT,
        salary_to=AMOUNT,
        salary_currency=TEXT,
        is_gross=FLAG,
    )
)
SNAPSHOT_SCHEMA = StructType(required(run_at=TIME) + STAGE_SCHEMA.fields)
QUARANTINE_SCHEMA = StructType(
    required(page_id=BIGINT, item_no=INT, run_at=TIME, reason=TEXT)
    + optional(content=TEXT)
)
SETTINGS_SCHEMA = StructType(required(id=INT) + optional(name=TEXT, value=TEXT))
LOADED_RUNS_SCHEMA = StructType(required(run_at=TIME, record_source=TEXT))
SEEN_PAGES_SCHEMA = StructType(required(page_id=BIGINT, run_at=TIME))
SURROGATE_MAP_SCHEMA = StructType(
    required(kind=TEXT, removed_id=BIGINT, survivor_id=BIGINT)
)


def primary_key(table: str) -> str:
    """Return the name of a core table's primary key column."""
    return CORE_SCHEMAS[table].names[0]


def has_required_null_sql(table: str) -> str:
    """Build a SQL predicate matching core table rows with a null in any required column."""
    required_cols = [field.name for field in CORE_SCHEMAS[table] if not field.nullable]
    return "(" + " OR ".join(f"{column} IS NULL" for column in required_cols) + ")"
