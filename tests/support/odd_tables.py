"""Small random source tables in which nearly every row is an edge case.

All names, addresses and phone numbers are synthetic. Values have low cardinality, so ties,
duplicates, shared addresses, cycles and dangling foreign keys are common. Only the primary keys
are unique and non-null.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from touchline import codes
from touchline.sources.schemas import SCHEMAS, TIME

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
UNKNOWN_ID = 987_654_321

# Report window bounds, other local midnights, the current time and two DST transitions, in UTC.
BOUNDARY_TIMESTAMPS = [
    datetime(2026, 1, 4, 4, 59, 59),
    datetime(2026, 1, 4, 5),
    datetime(2026, 1, 10, 5),
    datetime(2026, 1, 11, 5),
    datetime(2026, 1, 11, 6),
    datetime(2026, 1, 12, 6),
    datetime(2025, 12, 28, 5),
    datetime(2025, 11, 2, 4),
    datetime(2025, 11, 2, 6),
    datetime(2025, 3, 9, 7),
]
TIME_OFFSETS = [
    timedelta(microseconds=1),
    timedelta(seconds=1),
    timedelta(minutes=10),
    timedelta(hours=4, minutes=30),
    timedelta(days=1),
    timedelta(days=7),
]
TEXTS = [
    "Ana",
    "ana  ",
    " Ana",
    "Ána",
    "ÁNA",
    "Lee",
    "Le",
    "",
    " ",
    "null",
    'a "b", c',
    "line\nbreak",
    "return\r\nfeed",
    "back\\slash\\",
    '\\"',
    "#hash",
    "岚 🙂",
    "long " * 80,
]
ADDRESSES = [f"coach{n}@example.org" for n in range(14)]
ADDRESSES += ["zoé@example.org", " pad@example.org", ""]
STATUSES = [*codes.DONE_STATUSES, "Required", "Not_Started", "In_Progress", " Provided"]

PROGRAM_IDS = [1, 2, 3, 4, 5, 6, 7, 2**40, LARGEST]
ORGANIZATION_IDS = [1, 2, 3, LARGEST]
SEASON_IDS = [1025, 1046, 1148, *range(1, 15), 9_999, 10_000, -4, LARGEST]
DIVISION_IDS = [*range(1, 40), LARGEST, SMALLEST]
PERSON_IDS = [*range(1, 34), LARGEST, LARGEST - 1, SMALLEST]
MEMBER_IDS = [*range(1, 34), LARGEST, SMALLEST]
ASSIGNMENT_IDS = [*range(1, 120), LARGEST]
REGISTRATION_IDS = [*range(1, 500), LARGEST, LARGEST - 1, SMALLEST]


class _RandomDataGenerator(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.07 else self.choice(values)

    def id_in(self, ids):
        """Return a foreign key skewed toward the first id, occasionally null or dangling."""
        return ids[0] if self.random() < 0.25 else self.maybe([*ids, UNKNOWN_ID])

    def spelling(self, values):
        text = self.maybe(values)
        return text and self.choice(
            [text, text, text.upper(), text.lower(), f"{text}  "]
        )

    def time(self):
        boundary = self.maybe(BOUNDARY_TIMESTAMPS)
        return boundary and boundary + self.choice(TIME_OFFSETS) * self.choice(
            [-1, -1, 0, 1]
        )

    def row(self, table, **overrides):
        """Build a row, filling unspecified columns with random values of their data type."""
        return {
            field.name: (
                overrides[field.name]
                if field.name in overrides
                else self._of_type(field.dataType)
            )
            for field in SCHEMAS[table]
        }

    def shuffled(self, rows):
        return self.sample(rows, len(rows))

    def with_repeats(self, rows):
        return self.shuffled(rows + self.sample(rows, len(rows) // 8))

    def _of_type(self, data_type):
        if data_type == TIME:
            return self.time()
        return self.maybe(
            TEXTS if data_type.typeName() == "string" else [1, 1, 1, 1, 1, 0, 0, 2]
        )


def generate_edge_case_tables(seed):
    rng = _RandomDataGenerator(seed)
    program_tables = _generate_program_tables(rng)
    return {
        **program_tables,
        **_generate_person_tables(rng),
        **_generate_activity_tables(rng, program_tables["seasons"]),
    }


def _generate_program_tables(rng):
    def make_subscriptions():
        entries = [
            {
                "los_id": rng.maybe([1, 2]),
                "los_name": rng.maybe(TEXTS),
                "is_active": flag,
            }
            for flag in rng.choice([[1], [1], [1], [1, 1, None], [0, 1], []])
        ]
        return rng.maybe([entries, [*entries, None]])

    end_dates = [datetime(9999, 12, 31)] * 3 + [
        BOUNDARY_TIMESTAMPS[5],
        BOUNDARY_TIMESTAMPS[5] - TIME_OFFSETS[0],
    ]
    programs = [
        rng.row(
            "programs",
            program_id=key,
            org_id=rng.maybe([*ORGANIZATION_IDS, 77]),
            league_id=rng.maybe([1, 2, 3, None]),
            subscriptions=make_subscriptions(),
        )
        for key in PROGRAM_IDS
    ]
    seasons = [
        rng.row(
            "seasons",
            season_id=key,
            program_id=rng.id_in(PROGRAM_IDS),
            default_end_date=rng.maybe(end_dates),
        )
        for key in SEASON_IDS
    ]
    divisions = [
        {"division_id": key, "season_id": rng.id_in(SEASON_IDS)} for key in DIVISION_IDS
    ]
    return {"programs": programs, "seasons": seasons, "divisions": divisions}


def _generate_person_tables(rng):
    def make_contacts(count, contact_types, values):
        return [
            rng.row(
                "contact_methods",
                person_id=rng.maybe([*PERSON_IDS, UNKNOWN_ID]),
                contact_type_id=rng.spelling(contact_types),
                contact_value=rng.spelling(values),
            )
            for _ in range(count)
        ]

    def make_role(key, role_ids, object_ids):
        return rng.row(
            "person_object_roles",
            person_object_role_id=key,
            person_id=rng.id_in(PERSON_IDS),
            member_id=rng.id_in(MEMBER_IDS),
            role_id=rng.spelling(role_ids),
            mapped_object_id=rng.id_in(object_ids),
            deleted_flag=rng.maybe([0, 0, 0, 0, 1]),
        )

    accounts = [
        rng.row(
            "accounts",
            person_id=rng.id_in(PERSON_IDS),
            login_user_name=rng.spelling(ADDRESSES),
        )
        for _ in range(30)
    ]
    members = [
        {
            "member_id": key,
            "person_id": rng.id_in(PERSON_IDS),
            "org_id": rng.id_in(ORGANIZATION_IDS),
        }
        for key in MEMBER_IDS
    ]
    role_keys = rng.sample(range(-100, 900), 260)
    return {
        "persons": [rng.row("persons", person_id=key) for key in PERSON_IDS],
        "accounts": rng.with_repeats(accounts),
        "contact_methods": rng.with_repeats(
            make_contacts(45, ["PEML", "PEML", "ATEML", "ATEML", "NOTE"], ADDRESSES[2:])
            + make_contacts(
                50,
                [*codes.PHONE_CONTACT_TYPES, "FAX"],
                ["555-0100", "555-0101, 2", "n/a", ""],
            )
        ),
        "org_members": members,
        "person_object_roles": [
            *[
                make_role(key, ["OD", "OD", "OA"], ORGANIZATION_IDS)
                for key in role_keys[:14]
            ],
            *[
                make_role(key, ["HC", "AC", "AC", "TM", " HC"], DIVISION_IDS)
                for key in role_keys[14:]
            ],
        ],
    }


def _generate_activity_tables(rng, seasons):
    program_by_season = {
        season["season_id"]: season["program_id"] for season in seasons
    }

    def make_registration(key):
        season_id = rng.id_in(SEASON_IDS)
        override_program = rng.random() < 0.1
        original_ids = [None, key, UNKNOWN_ID, *rng.choices(REGISTRATION_IDS, k=9)]
        if key in (1, 2, 3):
            original_ids = [key % 3 + 1]
        return rng.row(
            "registrations",
            registration_id=key,
            member_id=rng.id_in(MEMBER_IDS),
            season_id=season_id,
            program_id=(
                rng.choice([None, 2])
                if override_program
                else program_by_season.get(season_id, UNKNOWN_ID)
            ),
            registration_status=rng.spelling(STATUSES),
            bgc_status=rng.spelling(STATUSES),
            submitted_date=rng.choice([rng.time(), None]),
            bgc_submitted_date=rng.choice([rng.time(), None]),
            originally_submitted_registration_id=rng.choice(original_ids),
            originally_submitted_bgc_form_id=rng.choice(original_ids),
        )

    assignments = [
        {
            "season_assign_id": n,
            "season_id": rng.id_in(SEASON_IDS),
            "member_id": rng.id_in(MEMBER_IDS),
        }
        for n in ASSIGNMENT_IDS
    ]
    classes = [
        rng.row(
            "coach_classes",
            season_assign_id=rng.id_in(ASSIGNMENT_IDS),
            course_id=rng.maybe(range(51, 57)),
            overall_status_id=rng.spelling(["C", "C", "C", "I", "CX"]),
        )
        for _ in range(300)
    ]
    email_logs = [
        rng.row(
            "email_logs",
            email_type=rng.spelling(
                [*codes.REPORTED_EMAIL_TYPES, codes.VERIFICATION_CODE, "WELCOME"]
            ),
            to_email=rng.spelling(rng.choice([ADDRESSES, ADDRESSES, ADDRESSES[2:3]])),
        )
        for _ in range(1200)
    ]
    return {
        "registrations": [
            make_registration(key) for key in rng.shuffled(REGISTRATION_IDS)
        ],
        "season_assignments": assignments,
        "coach_classes": rng.with_repeats(classes),
        "email_logs": rng.with_repeats(email_logs),
    }
