"""Test the multi-team builds against per-team builds from files parsed in Python."""

from __future__ import annotations

import json

from tests import planar
from tests.awkward import feature_collection_json
from tests.comparing import assert_same_rows, collect_rows
from tests.planning import plans_written
from tests.sources.plain_csv import read_csv
from tests.tables import utc_datetime, with_row_ids, polygon_json, square
from uptake_atlas.plans.teams.dashboards import (
    folder_map_layers,
    folder_organisation_summary,
    generate_folder_dashboards,
)
from uptake_atlas.plans.teams.stores import team_features

HEADER = "Name,ProjectName,Stage\n"
WEST = polygon_json(square(0.0, 52.0))
EAST = polygon_json(square(1.0, 52.0))
BLMK = "Bedfordshire, Luton and Milton Keynes"

# Synthetic folders. Shared names must not match across folders, and one folder is itself named like a region.
FOLDERS = {
    "STP: one": {
        "report": {
            "A.csv": HEADER
            + "Ash,Flo,5\nAsh,Flo,5\nSTP: BLMK,Flo,3\nElm (East),Flo,1\nElm East,Flo 2,2\n",
            "_AB": HEADER + "Ash North,Zed,7\n,Zed,1\n",
            "Broken.csv": HEADER + 'Ash,"Flo',
        },
        "organisations": (
            "Name,Latitude,Longitude,Postcode,STP: Lead,Beds\nAsh,52,1,AB1,STP: X,9\nSTP: BLMK,tbc,0,STP: 1\n"
        ),
        "lsoa": [("a", None, WEST), ("a", None, EAST), ("b", None, None)],
        "la": [("E07", "Alpha", WEST)],
        "ics": [(None, BLMK, EAST)],
    },
    "two": {
        "report": {"A.csv": HEADER + "Ash South,Flo 3,4\nElm (East),Flo,1\n"},
        "organisations": "Name,Latitude,Longitude\nAsh,50,0\nAsh,50,0\n",
        "lsoa": [("b", None, WEST)],
        "ics": [(None, BLMK, WEST)],
    },
    "bare": {},
}
PROPERTIES = {
    "lsoa": ("LSOA11CD", "LSOA11NM"),
    "la": ("LAD21CD", "LAD21NM"),
    "ics": ("STP21CD", "STP21NM"),
}
SHARED_TABLES = {
    "ics_locations": [("ICS: BLMK", 52.0, 0.5)],
    "lsoa_ethnicity": [("a", 1.0), ("b", None)],
    "lsoa_age": [("a", 1, 1, 1, 1), ("b", 1, 1, 1, 2)],
    "lsoa_deprivation": [("a", "Area a", None, 2), ("b", "Area b", None, 7)],
    "la_statistics": [
        ("E07", "deprivation", 3),
        ("E07", "population", None, 20.0),
        ("E07", "ethnicity"),
    ],
}


def data_files():
    files = [("bare", "la", "cut.geojson", '{"features": [')]
    for folder, datasets in FOLDERS.items():
        files += [
            (folder, "report", *export) for export in datasets.get("report", {}).items()
        ]
        files += (
            [(folder, "organisations", "list.csv", datasets["organisations"])]
            if datasets
            else []
        )
        for layer in sorted(datasets.keys() & PROPERTIES):
            features = [
                ({**dict(zip(PROPERTIES[layer], area)), "Own": 1}, geometry)
                for *area, geometry in datasets[layer]
            ]
            files.append(
                (folder, layer, f"{layer}.geojson", feature_collection_json(*features))
            )
    return with_row_ids(
        (folder, dataset, "source", name, utc_datetime(1), text)
        for folder, dataset, name, text in files
    )


def build_team_tables(datasets):
    exports = [
        (name, *record)
        for name, text in datasets.get("report", {}).items()
        for record in read_csv(text, [])[2]
    ]
    org_records = read_csv(datasets.get("organisations"), [])[2]
    organisations = [
        (name, None, None if lat == "tbc" else float(lat), float(lon))
        for name, lat, lon, *_ in org_records
    ]
    features = [
        (layer, *area) for layer in PROPERTIES for area in datasets.get(layer, [])
    ]
    return {
        "portfolio_exports": with_row_ids(exports),
        "organisations": organisations,
        "boundary_features": with_row_ids(features),
    }


def test_build_scans_report_store_once_per_consumer(spark, tables):
    with plans_written(forbidden="/ledger") as plans:
        generate_folder_dashboards(
            spark, tables(data_files=data_files(), **SHARED_TABLES)
        )
    consumers = (
        "rejected files",
        "CSV",
        "bars",
        "counts",
        "lists",
        "projects",
        "mentions",
        "markers",
    )
    # Each view's plan is captured twice, with and without the bucket column, so count only one.
    assert sum(
        plan.count("/report_store/")
        for plan in plans
        if "AS selector_bucket" not in plan
    ) == len(consumers)


def test_summary_keeps_extra_columns_and_recodes_their_values(spark, tables):
    summary_df = folder_organisation_summary(spark, tables(data_files=data_files()))
    assert_same_rows(
        summary_df.filter("name IN ('Ash', 'ICS: BLMK', 'Elm (East)')"),
        [
            (
                "STP: one",
                "Ash",
                "AB1",
                52.0,
                1.0,
                1,
                "A - Flo<br>_AB - Zed",
                "Beds=9;STP: Lead=ICS: X",
            ),
            ("STP: one", "ICS: BLMK", "ICS: 1", None, 0.0, 1, "A - Flo", None),
            ("STP: one", "Elm (East)", None, None, None, 1, "A - Flo 2", None),
            *[("two", "Ash", None, 50.0, 0.0, 0, "A - Flo 3", None)] * 2,
            ("two", "Elm (East)", None, None, None, 1, "", None),
        ],
    )


def test_map_layers_keep_feature_geometry_and_classify_values_per_folder(spark, tables):
    layers_df = folder_map_layers(
        spark, tables(data_files=data_files(), **SHARED_TABLES)
    )
    west, east = (
        planar.wkb_hex("Polygon", planar.parse_polygons(geometry))
        for geometry in (WEST, EAST)
    )
    deciles_df = layers_df.filter("metric = 'imd_decile'").select(
        "folder", "area_key", "value_class", "feature_no", "wkb_hex"
    )
    expected = [
        ("STP: one", "a", 0, 1, west),
        ("STP: one", "a", 0, 2, east),
        ("STP: one", "b", 9, 3, None),
    ]
    assert_same_rows(deciles_df, [*expected, ("two", "b", 0, 1, west)])


def test_only_changed_boundary_files_are_reprocessed(spark, tables, out_dir):
    def write_boundary_files(*codes):
        contents = (
            feature_collection_json(({"LAD21CD": code, "Own": [1]}, WEST))
            for code in codes
        )
        return tables(
            data_files=with_row_ids(
                ("f", "la", "source", "la.geojson", utc_datetime(1), text)
                for text in contents
            )
        )

    team_features(spark, write_boundary_files("kept", "before", "gone"), out_dir)
    features = team_features(
        spark, write_boundary_files("kept", "after"), out_dir
    ).collect()
    assert sorted(json.loads(row.properties)["LAD21CD"] for row in features) == [
        "after",
        "kept",
    ]
    assert all(json.loads(row.properties)["Own"] == [1] for row in features)
    assert collect_rows(
        spark.read.parquet(f"{out_dir}/boundary_store/v*1-*/rows").select("area_code")
    ) == [("after",)]
