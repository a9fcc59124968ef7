"""Small hand-built raw tables with known linkage results.

All names, SIRETs and payloads are made up for the tests. Every longitude
is 2.35; 0.0001 degree of latitude is 11.12 m.
"""

from __future__ import annotations

import datetime as dt

from placelink.plans.restaurants import INSPECTION_COLUMNS, PLACE_COLUMNS

POINT = "struct<lon:double,lat:double>"

INSPECTION_SCHEMA = ", ".join(
    f"{c} {'timestamp' if c == 'date_inspection' else POINT if c == 'geores' else 'string'}"
    for c in INSPECTION_COLUMNS
)
PLACE_SCHEMA = ", ".join(
    f"{c} {POINT if c == 'meta_geo_point' else 'date' if c in ('meta_first_update', 'meta_last_update') else 'bigint' if c in ('meta_versions_number', 'meta_users_number') else 'string'}"
    for c in PLACE_COLUMNS
)
LOG_SCHEMA = "meta_osm_id bigint, response string, created_at timestamp_ntz"

# (id, name, latitude, type, siret)
PLACES = [
    ("1", "Café de la Gare", 48.80, "restaurant", None),
    ("2", "Chez Léon", 48.81, "fast_food", None),
    ("3", "Le Phénix", 48.82, "restaurant", "33333333300033"),
    ("4", "La Marée", 48.83, "restaurant", None),
    ("5", "Bar du Port", 48.84, "bar", None),
    ("6", None, 48.85, "restaurant", "66666666600066"),
    ("7", "Le Relais", 48.86, "restaurant", None),
    ("8", "寿司", 48.87, "restaurant", None),
    ("9", "Pizza Roma", 48.88, "restaurant", None),
    ("10", "Les Halles", 48.89, "restaurant", None),
]

# (name, latitude, date, grade, siret, filtre)
INSPECTIONS = [
    ("CAFE DE LA GARE SARL", 48.8001, "2024-03-01", "2", None, "Restaurants"),
    ("CAFE DE LA GARE SARL", 48.8001, "2024-09-01", "1", None, "Restaurants"),
    ("CAFE DE LA GARE SARL", 48.8001, "2024-09-01", "1", None, "Restaurants"),
    ("SASU CHEZ LEON", 48.8102, "2024-05-01", "2", None, "Restaurants"),
    ("HOLDING DUPONT", 48.82, "2024-02-01", "3", "33333333300033", "Restaurants"),
    ("HOLDING DUPONT", 48.82, "2024-08-01", "1", "99999999900099", "Restaurants"),
    ("LA MAREE", 48.83027, "2024-06-01", "1", None, "Restaurants"),
    ("BAR DU PORT", 48.84, "2024-06-01", "1", None, "Restaurants"),
    ("SANS NOM", 48.85, "2024-06-01", "1", "66666666600066", "Restaurants"),
    (None, 48.86, "2024-06-01", "1", None, "Restaurants"),
    ("SAS", 48.87, "2024-06-01", "4", None, "Restaurants"),
    ("PIZZA ROMANO2", 48.88026, "2024-06-01", "2", None, "Restaurants"),
    ("PIZZA ROMANO22", 48.88, "2024-06-01", "2", None, "Restaurants"),
    ("LES HALLES", 48.89, "2024-06-01", "1", None, "Boucherie"),
]


def place_row(pid, name, lat, kind, siret, **extra):
    row = {c: None for c in PLACE_COLUMNS}
    row.update(meta_osm_id=pid, name=name, type=kind, siret=siret,
               meta_geo_point=(2.35, lat) if lat is not None else None, **extra)
    return tuple(row[c] for c in PLACE_COLUMNS)


def inspection_row(name, lat, day, grade, siret, filtre, **extra):
    row = {c: None for c in INSPECTION_COLUMNS}
    row.update(app_libelle_etablissement=name, siret=siret, filtre=filtre,
               date_inspection=dt.datetime.fromisoformat(day + "T00:00:00+00:00") if day else None,
               app_code_synthese_eval_sanit=grade, geores=(2.35, lat) if lat is not None else None,
               adresse_2_ua="1 rue de la Gare", code_postal="75001", libelle_commune="PARIS",
               dep_name="Paris", dep_code="75", com_code="75101", **extra)
    return tuple(row[c] for c in INSPECTION_COLUMNS)


def google_payload(rating, count, name):
    return ('{"places": [{"rating": %s, "userRatingCount": %d, "displayName": {"text": "%s", '
            '"languageCode": "fr"}}]}' % (rating, count, name))


def tables(spark):
    insp = spark.createDataFrame([inspection_row(*r) for r in INSPECTIONS], INSPECTION_SCHEMA)
    places = spark.createDataFrame([place_row(*r) for r in PLACES], PLACE_SCHEMA)
    google = spark.createDataFrame([
        (1, google_payload(4.4, 120, "Caf\\u00e9 de la Gare"), dt.datetime(2024, 10, 5, 12)),
        (1, google_payload(4.5, 130, "Caf\\u00e9 de la Gare"), dt.datetime(2024, 11, 5, 12)),
    ], LOG_SCHEMA)
    details = spark.createDataFrame([
        (1, '{"location_id": "901", "rating": "4.0", "num_reviews": "37"}', dt.datetime(2024, 11, 5, 12, 0, 5)),
    ], LOG_SCHEMA)
    return insp, places, google, details
