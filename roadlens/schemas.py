"""Table schemas, the landed-page and road-object schemas, and code lists."""

from __future__ import annotations

# Display labels of the road-category codes (vegkategori). Other codes pass through.
CATEGORY_LABELS = {
    "E": "Europaveg",
    "F": "Fylkesveg",
    "K": "Kommunal veg",
    "P": "Privat veg",
    "R": "Riksveg",
    "S": "Skogsveg",
}

# Incident years that have a partition when the incident table is created.
DECLARED_YEARS = (2022, 2023, 2024, 2025, 2026)

# The property of a speed-limit object that holds the posted limit.
SPEED_LIMIT_PROPERTY = "Fartsgrense"

SPEED_LIMIT_COLUMNS = (
    "nvdb_id", "vegkategori", "fylke", "kommune", "veglenkesekvensid",
    "startdato", "sist_modifisert", "geometri_wkt", "fartsgrense",
)
SPEED_LIMIT_DDL = (
    "nvdb_id bigint, vegkategori string, fylke int, kommune int, veglenkesekvensid bigint, "
    "startdato timestamp, sist_modifisert timestamp, geometri_wkt string, fartsgrense int"
)

INCIDENT_COLUMNS = (
    "id", "created_at", "updated_at", "veglenkesekvensid", "relativ_posisjon",
    "vegvedlikehold", "rand_float", "year",
)
INCIDENT_DDL = (
    "id string, created_at timestamp, updated_at timestamp, veglenkesekvensid bigint, "
    "relativ_posisjon double, vegvedlikehold string, rand_float double, year int"
)
# Content of an incident: everything but the id and the load stamps.
INCIDENT_CONTENT = ("veglenkesekvensid", "relativ_posisjon", "vegvedlikehold", "rand_float", "year")

# Columns an incident CSV file may carry, with their target types, and the one it must carry.
CSV_COLUMN_TYPES = {
    "id": "uuid",
    "veglenkesekvensid": "bigint",
    "relativ_posisjon": "double",
    "vegvedlikehold": "string",
    "rand_float": "double",
    "year": "int",
}
CSV_REQUIRED_COLUMN = "year"

# Whole-field tokens an incident CSV uses for a missing value.
CSV_NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>", "#N/A")

# Road object as read from a landed page. Every leaf is text and is converted
# afterwards, so a value of an unexpected JSON type never fails the parse.
PLACEMENT_DDL = (
    "struct<veglenkesekvensid: string, startposisjon: string, sluttposisjon: string>"
)
ROAD_OBJECT_DDL = (
    "struct<id: string, "
    "metadata: struct<startdato: string, sist_modifisert: string>, "
    "egenskaper: array<struct<navn: string, verdi: string>>, "
    "geometri: struct<wkt: string>, "
    "lokasjon: struct<fylker: array<string>, kommuner: array<string>, "
    "vegsystemreferanser: array<struct<vegsystem: struct<vegkategori: string, nummer: string>>>, "
    f"stedfestinger: array<{PLACEMENT_DDL}>>>"
)
# A landed page with its objects kept as JSON text, one string per element.
PAGE_TEXT_DDL = "objekter array<string>, metadata struct<neste: struct<href: string>>"
# A landed page with its objects parsed.
PAGE_DDL = f"objekter array<{ROAD_OBJECT_DDL}>, metadata struct<neste: struct<href: string>>"

#: Characters trimmed around free text.
WHITE_SPACE = " \t\n\r\f\v"
