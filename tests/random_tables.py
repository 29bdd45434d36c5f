"""Random input tables with low-cardinality values, so keys collide, repeat and are substrings of each other.

All data is synthetic.
"""

from __future__ import annotations

import random
from datetime import timedelta

from tests import awkward
from tests.tables import (
    utc_datetime,
    multipolygon_json,
    with_row_ids,
    polygon_json,
    square,
)

_NAME_FRAGMENTS = [
    "a",
    "b",
    "ab",
    " ",
    ".",
    "a+",
    "(a)",
    "(b",
    "[ab]",
    "|b",
    "STP: ",
    "ICS: ",
    "😀",
    "Hospital Trust",
    "\n",
]
_PROJECT_FRAGMENTS = ["p", "q", "P", " ", "<br>", "<", "\n", "STP: ", "ICS: ", "A - "]
_FILE_FRAGMENTS = ["A", "B", " - ", "STP: ", "ICS: ", ".csv", ".CSV", ">"]
_NOTE_FRAGMENTS = ["x" * 30, "\n", "\r", '"', ",", "\\", "STP: ", "😀"]
_STAGES = [*"012345678", "3.1", "10", "07", "x", "99999999999"]
_INTERESTS = [
    "Decision Yes - a",
    "Decision No - b",
    "Decision No",
    " - ",
    "",
    "STP: x",
    "ICS: x",
]
_EXPORT_DAYS = [0, 30, 31, 59, 60, 120, 180, 181, 182, 210, 300, 365, 400]


class RandomTables:
    """Seeded generator of random rows for the input tables."""

    def __init__(self, seed: int) -> None:
        self._rng = random.Random(seed)
        self._names = ["STP: BLMK", "ICS: BLMK", *self._texts(_NAME_FRAGMENTS, 70)]
        self._projects = self._texts(_PROJECT_FRAGMENTS, 14)
        self._files = self._texts(_FILE_FRAGMENTS, 7)
        self._places = [
            (52 + self._rng.uniform(-0.03, 0.1), self._rng.uniform(-0.03, 0.1))
            for _ in range(14)
        ]
        self._places += [(0.0, 0.0), (95.0, 0.0), self._places[0][::-1]]

    def rows(self) -> dict[str, list[tuple]]:
        pick, rng = self._pick, self._rng
        lsoa_codes = [f"L{i}" for i in range(60)]
        la_codes = [
            f"{prefix}{i}" for prefix in ("E06", "E07", "E09") for i in range(4)
        ]
        ics_names = [*self._names[:8], "Bedfordshire, Luton and Milton Keynes"]
        postcodes = ["A1 1A", "a11a", "B2", "C3", " ", ""]
        datasets = ["deprivation", "population", "ethnicity", "other"]
        percentages = [0.0, 1.5, 2.0, 3.0]
        features = [
            ("lsoa", pick(lsoa_codes), pick("mn"), pick([self._tile()]))
            for _ in range(80)
        ]
        features += [
            ("la", pick(la_codes), pick(["X", "Melton", "rutland"]), self._outline())
            for _ in range(12)
        ]
        features += [
            ("ics", pick("IJK"), pick(ics_names), self._outline()) for _ in range(12)
        ]
        return {
            "portfolio_exports": [
                (
                    row_seq,
                    rng.choice(self._files),
                    *self._cells(self._names, self._projects),
                )
                for row_seq in rng.sample(range(-200_000, 900_000), 450)
            ],
            "export_history": self._history(),
            "organisations": [
                (pick(self._names), pick(postcodes), *self._place()) for _ in range(70)
            ],
            "ics_locations": [(pick(ics_names), *self._place()) for _ in range(12)],
            "postcodes": [(rng.choice(postcodes), *self._place()) for _ in range(6)],
            "boundary_features": with_row_ids(features),
            "lsoa_ethnicity": [
                (pick(lsoa_codes), pick(percentages)) for _ in range(90)
            ],
            "lsoa_age": [
                (pick(lsoa_codes), *(pick(range(4)) for _ in range(4)))
                for _ in range(90)
            ],
            "lsoa_deprivation": [
                (pick(lsoa_codes), pick("mn"), pick(la_codes), pick(range(8)))
                for _ in range(90)
            ],
            "la_statistics": [
                (
                    pick(la_codes),
                    rng.choice(datasets),
                    pick(range(7)),
                    pick(percentages),
                    pick(percentages),
                )
                for _ in range(60)
            ],
            "api_responses": with_row_ids(self._response() for _ in range(60)),
        }

    def _pick(self, values):
        return None if self._rng.random() < 0.08 else self._rng.choice(values)

    def _texts(self, fragments, count, longest=3):
        return [
            "".join(self._rng.choices(fragments, k=self._rng.randint(1, longest)))
            for _ in range(count)
        ]

    def _cells(self, names, projects):
        notes = [None, None, *self._texts(_NOTE_FRAGMENTS, 1, longest=5)]
        return tuple(map(self._pick, (names, projects, _STAGES, _INTERESTS, notes)))

    def _instant(self):
        return utc_datetime(1) + timedelta(
            days=self._rng.choice(_EXPORT_DAYS),
            microseconds=self._rng.choice([0, 0, -1]),
        )

    def _history(self):
        rows_by_key = {}
        for _ in range(2500):
            exported_at = self._instant()
            delay = timedelta(
                days=self._rng.choice([0, 1, 35, 36, 70]),
                microseconds=self._rng.choice([0, 0, 1]),
            )
            key = (
                self._rng.choice(self._files),
                exported_at,
                exported_at + delay,
                self._rng.randrange(40),
            )
            rows_by_key[key] = self._cells(self._names[:6], self._projects[:3])
        return [(*key, *values) for key, values in rows_by_key.items()]

    def _place(self):
        return (
            self._pick([coordinate]) for coordinate in self._rng.choice(self._places)
        )

    def _tile(self):
        column = self._rng.randrange(8)
        row = self._rng.randrange(8)
        return polygon_json(
            square(column / 100, round(52 + row / 100, 2), 0.01)[
                :: self._rng.choice([1, -1])
            ]
        )

    def _outline(self):
        x = self._rng.uniform(-0.02, 0.05)
        y = self._rng.uniform(51.98, 52.05)
        with_hole = polygon_json(square(x, y, 0.06), square(x + 0.01, y + 0.01, 0.02))
        overlapping = multipolygon_json(
            [square(x, y, 0.03)], [square(x + 0.02, y + 0.02, 0.03)]
        )
        return self._pick([polygon_json(square(x, y, 0.05)), with_hole, overlapping])

    def _response(self):
        fields = {
            "ProjectID": range(9),
            "ProjectCode": ["PR000098", "x"],
            "ProjectName": self._projects,
            "Note": "ab",
        }
        records = [
            {
                name: self._pick(values)
                for name, values in fields.items()
                if self._rng.random() < 0.9
            }
            for _ in range(self._rng.randrange(4))
        ]
        entity = self._rng.choice(["Project", "ProjectExtended", "Other"])
        return (
            entity,
            self._instant(),
            self._rng.choice([200, 200, 200, 500]),
            awkward.page(*records),
        )
