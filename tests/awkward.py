"""A small test dataset of edge cases.

All rows are synthetic, including the malformed files and API responses.
"""

from __future__ import annotations

import json

from tests.tables import (
    utc_datetime,
    multipolygon_json,
    with_row_ids,
    polygon_json,
    square,
)

_SHARED_PROJECT_EXPORTS = [
    ("Peers.csv", f"Peer {peer}", f"Shared {project}", f"{(peer + project) % 8}")
    for peer in range(8)
    for project in range(7)
    if project != peer
]

EXPORTS = [
    (
        "Local.csv",
        "Ash Trust",
        "Flo",
        "3 - Decision",
        "Decision Yes - funded",
        "a" * 120,
    ),
    (
        "Local.csv",
        "Ash Trust North",
        "Flo 2",
        "3 - Decision",
        "Decision No - cost - twice\nover",
        "a" * 49,
    ),
    ("Local.csv", "STP: BLMK", "Flo", "7 - Sustained"),
    ("Local.csv", "ICS: BLMK", "Flo", "7 - Sustained"),
    ("Local.csv", "Elm (East)", "Flo", None, None, "a" * 50),
    ("Local.csv", "Elm (East)", "Other", "5"),
    ("Local.csv", "Elm East", "Flo 2", "6", "", ""),
    (
        "Local.csv",
        "Ash Trust",
        "Flo",
        "3 - Decision",
        "Decision Yes - funded",
        "a" * 120,
    ),
    (
        "Local.csv.csv",
        "Ash Trust",
        "Flo",
        "3 - Decision",
        "Decision Yes - funded",
        "a" * 120,
    ),
    (
        "Local.csv.csv",
        "Ash Trust",
        "Flo",
        "1 - Knowledge",
        "Told by STP: lead",
        ' "quoted", \\ and\r\nbroken ',
    ),
    (
        "Local Delivery.csv",
        "Ash Trust",
        "Echo",
        "4 - Implementation",
        "Decision No - late",
    ),
    (
        "Local Delivery.csv",
        "New Clinic",
        "Echo",
        "3.1",
        "Yes - verbal",
        "😀" * 75 + "\n\n" + "é\r" * 30,
    ),
    ("Local Delivery.csv", "STP: Norfolk and Waveney", "Echo", "02 - interest"),
    ("Local Delivery.csv", "Oak (old site", "Two\nlines", "99999999999999999999"),
    ("Local Delivery.csv", "St. Ann's", "Two\nlines", "10 - Archived"),
    (
        "Local Delivery.csv",
        "StX Ann's",
        "Tag<br>end",
        "0000000000003",
        "Decision No, then Yes - maybe",
    ),
    ("STP: Board.CSV", "Care+ Home", "STP: Plan", "On hold"),
    ("STP: Board.CSV", "Caree Home", None, "٣"),
    ("Safer Care.csv", None, "Steady Steps", "5"),
    ("Safer Care.csv", "STP: Cambridge and Peterborough", "Steady Steps", "5"),
    ("Safer Care.csv", "Birchwood Medical Centre", "Steady Steps Plus", "6"),
    ("Safer Care.csv", "Birchwood Medicl Centre", " steady steps ", "2"),
    ("Safer Care.csv", "BIRCHWOD MEDICL CENTRE", "", "2"),
    ("Safer Care.csv", "  ", "  ", ""),
    ("Safer Care.csv", "😀 Zed", "Ａ", "1"),
    ("Safer Care.csv", "Ａ Zed", "😀", "1"),
    ("Safer Care.csv",),
    *[("Region.csv", "ICS: BLMK", f"Plan {number}", "5") for number in range(10)],
    *_SHARED_PROJECT_EXPORTS,
]

HISTORY = [
    ("Local.csv", utc_datetime(1), utc_datetime(1, 2), 1, "Ash Trust", "Flo", "1"),
    ("Local.csv", utc_datetime(1), utc_datetime(1, 2), 2, "STP: BLMK", "Flo", "2"),
    ("Local.csv", utc_datetime(1), utc_datetime(1, 2), 3, "New Clinic", "Flo", "4"),
    (
        "Local.csv",
        utc_datetime(1),
        utc_datetime(1, 9),
        1,
        "Ash Trust",
        "Flo",
        "3",
        "Decision No",
    ),
    (
        "Local.csv",
        utc_datetime(2, 29, 23),
        utc_datetime(4, 20),
        1,
        "Ash Trust",
        "Flo",
        "5",
    ),
    (
        "Local.csv",
        utc_datetime(2, 29, 23),
        utc_datetime(4, 20),
        2,
        "STP: BLMK",
        "Flo",
        "2",
    ),
    ("Local.csv", utc_datetime(3), utc_datetime(4, 5), 1, "Ash Trust", "Flo", "4"),
    ("Local.csv", utc_datetime(3), utc_datetime(4, 5), 2, "New Clinic", "Flo", "6"),
    ("Local.csv", utc_datetime(3), utc_datetime(4, 5, 1), 2, "New Clinic", "Flo", "10"),
    ("Local.csv", utc_datetime(3, 20), utc_datetime(3, 21), 1, "Ash Trust", "Flo", "6"),
    ("Local.csv", utc_datetime(8), utc_datetime(8, 2), 7, "ICS: BLMK", "Flo", "2"),
    ("Local.csv", utc_datetime(8), utc_datetime(8, 2), 8, "ICS: BLMK", "Flo", "2"),
    ("Local.csv", utc_datetime(8), utc_datetime(8, 2), 9, "STP: BLMK", "Flo", "2"),
    ("Local.csv", utc_datetime(8), utc_datetime(8, 2), 10, "New Clinic", "Flo", "5"),
    ("Local.csv", utc_datetime(8), utc_datetime(8, 3), 3, "ICS: BLMK", "Flo", "2"),
    ("Local.csv", utc_datetime(8), utc_datetime(8, 3), 4, "Half Placed", None),
    ("Local.csv", utc_datetime(8), utc_datetime(8, 3), 5, "New Clinic", "Flo", "7"),
    ("Local", utc_datetime(3), utc_datetime(1, 2), 1, "New Clinic", "Flo 2", "1"),
    (
        "Gone.csv",
        utc_datetime(12, 31, 23, year=2023),
        utc_datetime(1),
        1,
        "Old Clinic",
        "Old",
        "7",
    ),
    ("Blank.csv", utc_datetime(10), utc_datetime(10), 1),
]

ORGANISATIONS = [
    ("Ash Trust", "AB1 2CD", 52.005, 0.002),
    ("Ash Trust", "AB1 2CD", 52.005, 0.002),
    ("Ash Trust", None, 52.005, 0.025),
    ("Ash Trust North", "ab12cd", 52.005, 0.002),
    ("Elm (East)", "AB1 2CD", 0.002, 52.005),
    ("Idle Practice", " a b1 2cd"),
    ("Half Placed", "ZZ9", 52.0, None),
    ("Half Placed", " ", None, 1.0),
    ("STP: BLMK", "AB1 2CD", 52.0151, 0.0152),
    ("ICS: Norfolk and Waveney", None, 0.0, 0.0),
    ("Oak (old site", "AB1 2CD", 520.0, 0.0),
    ("St. Ann's", "CD3 4EF", 90.0, 180.0),
    ("Birchwood Medical Centre", None, -33.0, -179.99),
    ("^Peer [12]$|Zed", None, 52.005, 0.5),
    ("(?i)ash trust",),
    ("",),
    (None, "AB1 2CD", 53.0, 0.0),
]

_RING = square(0.03, 52.0, 0.01)
BOUNDARIES = [
    ("lsoa", "A", "Alpha", polygon_json([[-0.0, 52.0], *square(0.0, 52.0, 0.01)])),
    ("lsoa", "B", "Beta", polygon_json(square(0.01, 52.0, 0.01)[::-1])),
    ("lsoa", "B", "Beta", polygon_json(square(0.01, 52.0, 0.01)[::-1])),
    (
        "lsoa",
        "C",
        "Gamma",
        multipolygon_json([square(0.02, 52.0, 0.01)], [square(0.3, 52.0, 0.002)]),
    ),
    ("lsoa", "C", "Gamma again", polygon_json(square(0.4, 52.0, 0.01))),
    (
        "lsoa",
        "D",
        "Around",
        multipolygon_json([square(0.01, 52.01, 0.01), square(0.014, 52.014, 0.003)]),
    ),
    ("lsoa", "E", "Enclave", polygon_json(square(0.014, 52.014, 0.003))),
    ("lsoa", "F", "Far", polygon_json(square(179.98, -33.0, 0.01))),
    ("lsoa", "G", "Flat", polygon_json([[1, 1], [2, 2], [3, 3], [1, 1]])),
    ("lsoa", "H", "Remote", polygon_json(square(-70.0, 10.0, 0.01))),
    ("lsoa", "W", "West", polygon_json(square(-0.01, 52.0, 0.01))),
    ("lsoa", None, None, polygon_json(_RING)),
    ("lsoa", "X1", None, None),
    ("lsoa", "X2", None, polygon_json(_RING)[:-5]),
    ("lsoa", "X3", None, polygon_json(_RING) + " trailing"),
    ("lsoa", "X4", None, f"[{polygon_json(_RING)}]"),
    ("lsoa", "X5", None, '{"type": "Point", "coordinates": [0, 52]}'),
    ("lsoa", "X6", None, "{}"),
    ("lsoa", "X7", None, polygon_json()),
    ("lsoa", "X8", None, polygon_json(_RING[:-1])),
    ("lsoa", "X9", None, polygon_json([[*point, 0] for point in _RING])),
    ("lsoa", "Y1", None, polygon_json([[str(x), y] for x, y in _RING])),
    ("lsoa", "Y2", None, polygon_json([_RING[0], [None, 1], *_RING[2:]])),
    ("lsoa", "Y3", None, multipolygon_json(_RING)),
    ("lsoa", "Y4", None, multipolygon_json([_RING], [])),
    ("lsoa", "Y5", None, polygon_json(_RING).replace('"', "'")),
    (
        "lsoa",
        "Y6",
        None,
        json.dumps({"type": "Polygon", "coordinates": json.dumps([_RING])}),
    ),
    ("lsoa", "Y7", None, polygon_json(_RING, None)),
    ("la", "E06000001", "Merged", polygon_json(square(-0.02, 51.99, 0.04))),
    ("la", "E07000003", "melton", polygon_json(square(0.011, 51.99, 0.5))),
    ("la", "E07000002", "Melton Vale", None),
    ("la", "E09000001", "Borough", None),
    ("la", "E07000004", None, None),
    (
        "ics",
        "E54000001",
        "Bedfordshire, Luton and Milton Keynes",
        polygon_json(square(-1.0, 51.0, 2.0)),
    ),
    ("ics", "E54000002", "Norfolk and Waveney Health and Care Partnership", None),
    ("ics", None, "Mid and South Essex", polygon_json(square(5.0, 51.0))),
]


def page(*records: object, context: object = "made-up#Project") -> str:
    """Build the JSON body of an OData response."""
    return json.dumps({"@odata.context": context, "value": records})


def project(
    project_id: int | None, name: str | None = None, code: str | None = None
) -> dict:
    """Build a Project entity record."""
    return {
        "ProjectID": project_id,
        "ProjectCode": code,
        "ProjectName": name,
        "Archived": False,
    }


RESPONSES = [
    (
        "Project",
        utc_datetime(3),
        200,
        page(project(98, "Old", "PR000098"), project(98, " Steady STEPS", "PR000098")),
    ),
    (
        "Project",
        utc_datetime(1),
        200,
        page(
            project(98, "Older", "PR1"),
            project(7, "Was", "PR000098"),
            project(None, "Flo"),
        ),
    ),
    (
        "Project",
        utc_datetime(2),
        200,
        page({"ProjectID": 7}, project(2**62 + 1, 'Café "\n😀'), {}, None),
    ),
    (
        "Project",
        utc_datetime(2),
        200,
        page(project(8, "steady steps"), project(9, " ")),
    ),
    ("Project", utc_datetime(2), 200, page()),
    ("Project", utc_datetime(9), 500, page(project(98, "From a failure"))),
    ("Project", utc_datetime(9), 200, page(project(98, "Cut off"))[:-2]),
    ("Project", utc_datetime(9), 200, page(project(98, "Trailing")) + "x"),
    ("Project", utc_datetime(9), 200, page(project(98, "Numeric context"), context=5)),
    (
        "Project",
        utc_datetime(9),
        200,
        '{"@odata.context": "made-up", "value": {"ProjectID": 98}}',
    ),
    ("Project", utc_datetime(9), 200, None),
    (
        "ProjectExtended",
        utc_datetime(2),
        200,
        page(
            {"ProjectID": 98, "Note": "On track"},
            {"ProjectID": 5, "ProjectName": "Own"},
        ),
    ),
    ("ProjectExtended", utc_datetime(2), 503, "<html>Back soon</html>"),
]

_HEADER = "Name,ProjectName,Stage,Interest,WhyImportant"
EXPORT_FILES = [
    f'\ufeff\r\n{_HEADER}\r\nAsh,Flo,3,"N/A","two\r\nlines, ""quoted"""\r\n\r\n Ash ,Flo\r\n Ash ,"Flo",,\r\n',
    'Team,ProjectName,Portfolio,Name,Area\nJade,Flo,Other,5" pipe\\,North\n,,,,\n""\nnan,"a"b,x,😀',
    "Name,ProjectName",
    "Name,Project Title\nAsh,Flo\n",
    'Name,ProjectName\nAsh,"never closed\nElm,Flo\n',
    "Name,ProjectName\nAsh,Flo,\n",
    "\ufeff\n\r\n",
    None,
]
ORGANISATION_FILES = [
    'Longitude,Name,Latitude\n 0.5 ,Ash,+52.\n1e-2,Elm,"52,1"\nN/A,Oak,.5\n1d,Yew,inf\n,Fir, \n',
    "Title\nAsh\n",
]


def feature_collection_json(*features: tuple[dict | None, str | None]) -> str:
    """Serialise (properties, geometry JSON) pairs as a GeoJSON FeatureCollection."""
    feature_dicts = [
        {
            "geometry": geometry and json.loads(geometry),
            "type": "Feature",
            "properties": properties,
        }
        for properties, geometry in features
    ]
    return json.dumps(
        {"type": "FeatureCollection", "features": feature_dicts}, indent=1
    )


_LSOA_GEOJSON = feature_collection_json(
    (
        {"LSOA11CD": "A", "LSOA11NM": "Alpha", "LAD21CD": "E06"},
        polygon_json([[-0.0, 52.0], *square(0.0, 52.0)]),
    ),
    ({"LAD21CD": "E06"}, multipolygon_json([_RING])),
    (None, None),
    ({"LSOA11CD": "B"}, polygon_json(_RING[:-1])),
)
FILES = [
    *[
        ("east", "report", "source", f"File {number}.csv", utc_datetime(2), text)
        for number, text in enumerate(EXPORT_FILES)
    ],
    *[
        ("east", "organisations", "source", "organisations.csv", utc_datetime(2), text)
        for text in ORGANISATION_FILES
    ],
    ("west", "report", "source", "File 0.csv", utc_datetime(1), EXPORT_FILES[0]),
    ("west", "report", "target", "report", utc_datetime(1)),
    ("north", "report", "target", "report", utc_datetime(1)),
    ("east", "lsoa", "source", "lsoa.geojson", utc_datetime(2), _LSOA_GEOJSON),
    ("east", "lsoa", "target", "lsoa.store", utc_datetime(1)),
    ("east", "la", "source", "la.geojson", utc_datetime(2), _LSOA_GEOJSON),
    ("east", "ics", "source", "ics.geojson", utc_datetime(2), _LSOA_GEOJSON[:-3]),
    ("west", "lsoa", "source", "lsoa.geojson", utc_datetime(2), _LSOA_GEOJSON),
    ("west", "lsoa", "target", "lsoa.store", utc_datetime(2)),
    ("west", "la", "source", "la.geojson", utc_datetime(2), feature_collection_json()),
]

TABLES = {
    "portfolio_exports": with_row_ids(EXPORTS),
    "export_history": HISTORY,
    "data_files": with_row_ids(FILES),
    "organisations": ORGANISATIONS,
    "ics_locations": [
        ("ICS: BLMK", 52.0, -0.4),
        ("ICS: BLMK",),
        ("ICS: Norfolk and Waveney", 52.6, 1.2),
        ("ICS: Mid and South Essex", 51.6, 0.5),
        (None, 1.0, 1.0),
    ],
    "postcodes": [
        ("AB1 2CD", 52.006, 0.001),
        ("AB12CD", 52.005, 0.003),
        ("CD3 4EF", 52.0),
        (" ", 1.0, 1.0),
    ],
    "boundary_features": with_row_ids(BOUNDARIES),
    "lsoa_ethnicity": [
        ("A", 10.0),
        ("A", 12.5),
        ("B", None),
        ("C", 3.0),
        ("D", 4.0),
        ("e", 5.0),
        ("X1", 6.0),
        (None, 1.0),
    ],
    "lsoa_age": [
        ("A", 5, 5, 5, 1),
        ("B", 661, 661, 661, 17),
        ("C", 0, 0, 0, 0),
        ("D", None, 5, 5, 1),
        ("E", 1, 1, 1, 1),
        ("E", 2, 2, 2, 2),
        ("X1", 1, 2, 3, 4),
    ],
    "lsoa_deprivation": [
        ("A", "Alpha", "E07000090", 1),
        ("A", "Alpha", "E07000091", 4),
        ("B", None, "E07000091", 3),
        ("C", "Gamma", "E07000003", None),
        ("D", "Around", None, 9),
        ("E", "Enclave", "E07000091", 2),
        ("X1", "Shapeless", "E07000003", 11),
        (None, None, "E07000003", 1),
    ],
    "la_statistics": [
        *[
            (code, "deprivation", 2)
            for code in ("E07000002", "E07000003", "E07000004", "E09000001", None)
        ],
        *[
            (code, "population", None, 20.0)
            for code in ("E07000002", "E07000003", "E07000004", "E09000001")
        ],
        *[
            (code, "ethnicity")
            for code in (
                "E07000002",
                "E07000003",
                "E07000003",
                "E07000004",
                "E09000001",
            )
        ],
        ("E07000090", "population", None, 10.0),
        ("E07000091", "population", None, 30.0),
        ("E07000091", "population", None, 30.0),
        ("E07000091", "population", None, 40.0, 99.0),
    ],
    "api_responses": with_row_ids(RESPONSES),
}
