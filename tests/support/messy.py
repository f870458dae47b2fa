"""Generate small random source tables of dirty data, constrained only by their keys.

IDs and dates come from narrow ranges, so ties, overlaps, cycles and boundary dates are common.
Every nullable column, array and array element is sometimes null. All names, addresses and malformed
values are synthetic.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from crewledger.settings import OPEN_END, RUN_DATE, PLACEHOLDER_EMAIL
from tests.support import rows

NUM_PEOPLE = 60

_TEXTS = [
    "",
    " ",
    " x ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "<&>",
    "é",
    "é",
    "😀",
    "\\",
    "#",
]
_SURNAMES = [
    "Smith",
    " SMITH",
    "Smyth",
    "Smithe",
    "Smit",
    "Msith",
    "Smïth",
    "Sm😀th",
    "S",
    "T",
    "",
]
_AMOUNTS = [
    "12.5",
    "+12.5000",
    " 12.50 ",
    "-12.5",
    "0",
    "-0.004",
    ".005",
    "7.",
    "25000",
    "60000.0001",
]
_MALFORMED_AMOUNTS = [
    "1,250.00",
    "n/a",
    "NaN",
    "",
    "  ",
    "1e3",
    "1.00001",
    "1234567890123",
    "5\n",
    "\t5",
    ".",
]
_BOUNDARY_OFFSETS = [-59, -31, -30, -28, -27, -1, 0, 1, 3, 180, 181]
_ELEMENTS = ["Basic Salary", "Bonus", "Tax", "Net", "Gym", "Dental", "Levy", "Car"]
_CLASSES = [
    "Earnings",
    "Earnings",
    "Deductions",
    "Payments",
    *["Deductions"] * 2,
    "Employer Charges",
    "Earnings",
]
_GROUPS = [
    "Benefit_GYM",
    "Benefit_Benefit_DENTAL",
    "GYM",
    "BenefitXGYM",
    "Benefit_CAR",
    "Other",
]
_BALANCES = ["Gross", "Net Due", "Tax Payable"]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all source tables deterministically from ``seed``."""
    rng = _RandomValueGenerator(seed)
    assignments = _deduplicate(
        (_random_job(rng) for _ in range(330)),
        "assignment_id",
        "effective_start_date",
        "effective_sequence",
    )
    people = (_random_person(rng) for _ in range(150))
    return {
        "people": _deduplicate(people, "person_id", "effective_start_date"),
        "addresses": rng.with_copies([_random_address(rng) for _ in range(110)]),
        "service_periods": [
            _random_service(rng, service_id) for service_id in range(NUM_PEOPLE + 40)
        ],
        "assignments": rng.with_copies(assignments),
        "salaries": rng.with_copies([_random_salary(rng) for _ in range(260)]),
        "element_entries": rng.with_copies(
            [
                rows.element_entry(rng.person(), rng.randrange(9), *rng.span())
                for _ in range(600)
            ]
        ),
        "pay_actions": [_random_action(rng, action_id) for action_id in range(420)],
        "pay_results": _deduplicate(
            (_random_result(rng) for _ in range(5000)),
            "run_result_id",
            "input_value_id",
        ),
        "pay_periods": _build_periods(),
        "pay_inputs": [_input(rng, input_id) for input_id in range(16)],
        "org_units": _generate_units(rng),
        "lookup_values": _generate_lookups(rng),
    }


class _RandomValueGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def mostly(self, default, *alternatives):
        return default if self.random() < 0.85 else self.choice(alternatives)

    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def items(self, factory, max_items=3):
        return self.maybe(
            [
                self.maybe(factory())
                for _ in range(self.mostly(self.randint(1, max_items), 0))
            ]
        )

    def with_copies(self, table):
        return self.sample(
            table + self.choices(table, k=len(table) // 8), k=len(table) * 9 // 8
        )

    def person(self):
        return self.mostly(self.randrange(NUM_PEOPLE), self.randrange(3))

    def text(self):
        return self.maybe(self.choice(_TEXTS))

    def day(self):
        offsets = (
            self.choice(_BOUNDARY_OFFSETS),
            self.randint(-120, 10),
            self.randint(-1500, 0),
        )
        return self.mostly(
            RUN_DATE + timedelta(self.choice(offsets)),
            date(2004, 2, 29),
            date(2020, 2, 29),
        )

    def span(self):
        start, end = sorted([self.day(), self.day()])
        return self.mostly((start, self.pick(end, OPEN_END)), (end, start), (end, end))

    def moment(self, day=None):
        minutes = self.pick(0, 15, 30, 60, 61, 90, 1439)
        start = datetime.combine(
            day or self.pick(self.day(), date(2025, 6, 30)), datetime.min.time()
        )
        return start + timedelta(minutes=minutes, microseconds=self.mostly(0, 1))


def _deduplicate(table, *key_columns):
    return list(
        {tuple(row[name] for name in key_columns): row for row in table}.values()
    )


def _random_person(rng):
    def random_person_type():
        code = rng.mostly(rng.pick("EMP", "EMP", "EX_EMP"), "CWK", "PWK", "CON", None)
        return rows.person_type(
            code, *rng.pick((rows.HIRE_DATE, OPEN_END), map(rng.maybe, rng.span()))
        )

    def random_email():
        address = rng.mostly(
            f"{rng.pick('a', ' A')}{rng.randrange(60)}@example.org",
            "",
            PLACEHOLDER_EMAIL,
        )
        return rows.email(rng.maybe(address), rng.maybe(rng.pick("W1", "H1")))

    return rows.person(
        rng.person(),
        *rng.span(),
        person_number=rng.mostly(str(rng.randrange(200)), None, ""),
        date_of_birth=rng.maybe(date(1980, 1, rng.randint(1, 3))),
        sex=rng.mostly(rng.pick("F", "M"), "f", "U", None),
        title=rng.text(),
        first_name=rng.mostly(rng.pick("Ann", " ann ", "Bo"), None, ""),
        middle_name=rng.text(),
        last_name=rng.maybe(rng.choice(_SURNAMES)),
        nam_information15=rng.text(),
        nam_information16=rng.text(),
        person_types=rng.items(random_person_type, 2),
        emails=rng.items(random_email),
        contact_person_id=rng.mostly(None, None, rng.person()),
        creation_date=rng.moment(),
    )


def _random_address(rng):
    return rows.address(
        rng.person(),
        *rng.span(),
        address_type=rng.mostly("HOME", "MAIL"),
        address_line_1=rng.pick("1 Road", None),
        address_line_2=rng.text(),
        country=rng.pick("GB", "NL", "gb", "XX", "", None),
        postal_code=rng.text(),
        creation_date=rng.pick(rng.moment(), datetime(2025, 8, 1)),
    )


def _random_service(rng, service_id):
    start, end = rng.span()
    return rows.service(
        service_id if service_id < NUM_PEOPLE else rng.person(),
        start,
        None if end == OPEN_END else end,
        period_of_service_id=service_id,
        last_working_date=rng.maybe(rng.day()),
        attribute1=rng.pick("Y", "N", None),
    )


def _random_job(rng):
    def random_work_measure():
        value = rng.maybe(Decimal(rng.randint(0, 10_000)) / 10_000)
        return {"unit": rng.mostly("FTE", "HEAD", None), "value": value}

    person_id = rng.person()
    assignment_id = person_id + rng.mostly(0, NUM_PEOPLE)
    hours = rng.pick(
        "37.5", "20", "22.549", "19.999", "0.04", "0", "-7.25", rng.randint(1, 60)
    )
    return rows.job(
        rng.mostly(person_id, person_id, rng.person()),
        *rng.span(),
        assignment_id=assignment_id,
        effective_sequence=rng.randint(1, 2),
        effective_latest_change=rng.mostly("Y", "N"),
        assignment_number=rng.text(),
        period_of_service_id=rng.mostly(person_id, None, rng.randrange(120)),
        assignment_type=rng.mostly("E", "C", "P", "N"),
        assignment_status_type=rng.pick(*["ACTIVE"] * 4, "SUSPENDED", "INACTIVE"),
        primary_flag=rng.mostly("Y", "N"),
        primary_assignment_flag=rng.mostly("Y", "N", None),
        legislation_code=rng.mostly("GB", "IE", None),
        legal_entity_id=rng.mostly(rows.EMPLOYER, rows.EMPLOYER + 1, 3, None),
        organization_id=rng.maybe(rng.randrange(5)),
        position_id=rng.maybe(rng.randrange(3)),
        location_id=rng.maybe(rng.randrange(3, 6)),
        manager_assignment_id=rng.mostly(
            assignment_id + 1,
            assignment_id - 3,
            assignment_id,
            person_id,
            person_id + NUM_PEOPLE,
            None,
        ),
        full_part_time=rng.pick(
            "PART_TIME", "PART_TIME", "FIXED-TERM_FULL_TIME", "2ND_émploi", "", None
        ),
        normal_hours=rng.maybe(Decimal(hours)),
        ass_attribute_number1=rng.maybe(
            Decimal(rng.pick("3", "5", "2.33", "0", "0.01", "-4"))
        ),
        ass_attribute1=rng.text(),
        ass_attribute5=rng.pick("Y", "N", "y", None),
        ass_attribute6=rng.pick("Y", "N", "", None),
        work_measures=rng.items(random_work_measure, 2),
        payroll_relationship_id=rng.maybe(person_id),
        payroll_assignment_id=rng.maybe(rng.mostly(1, 2)),
        payroll_term_id=rng.maybe(rng.mostly(1, 2)),
        creation_date=rng.moment(),
    )


def _random_salary(rng):
    amount = rng.mostly(
        Decimal(rng.randint(1, 9_000_000)) / 100, "0", "-30000", "26000", "0.01"
    )
    start, end = rng.span()
    return rows.salary(rng.person(), rng.maybe(amount), start, rng.maybe(end))


def _random_action(rng, action_id):
    person_id = rng.person()
    return rows.action(
        action_id,
        person_id,
        payroll_action_id=rng.randrange(3),
        earn_time_period_id=rng.maybe(rng.pick(7, 8, rng.randint(5, 15))),
        payroll_relationship_id=rng.mostly(person_id, person_id, rng.person()),
        action_status=rng.mostly("C", "E", "M", "U"),
        retro_component_id=rng.mostly(None, 1),
        action_sequence=rng.randrange(6),
        creation_date=rng.moment(rng.mostly(date(2025, 6, 30), date(2025, 9, 1))),
    )


def _random_result(rng):
    input_id = rng.pick(0, rng.randrange(17), rng.randrange(17))
    valid_amount = str(Decimal(rng.randint(-50_000, 900_000)) / 10_000)
    return rows.result(
        rng.randrange(4000),
        rng.mostly(
            rng.pick(valid_amount, rng.choice(_AMOUNTS)),
            None,
            "999999999999.9999",
            *_MALFORMED_AMOUNTS,
        ),
        rng.randrange(10, 430),
        input_id,
        element_type_id=input_id % 8,
        payroll_assignment_id=rng.pick(None, None, 1, 1, 2),
        payroll_term_id=rng.pick(None, None, 1, 1, 2),
        creation_date=rng.moment(date(2025, 6, 30)),
    )


def _build_periods():
    week = {"start_date": date(2025, 7, 25), "end_date": date(2025, 7, 31)}
    reversed_dates = {"start_date": date(2025, 8, 20), "end_date": date(2025, 8, 10)}
    return [
        *map(rows.period, (5, 6, 7, 8)),
        rows.period(8, time_period_id=9, payroll_id=2),
        rows.period(8, time_period_id=10, period_category="C"),
        rows.period(
            8, time_period_id=11, payroll_id=3, period_name="2025/W31 a=b%", **week
        ),
        rows.period(7, time_period_id=12, payroll_id=2, process_sub_date=None),
        rows.period(8, time_period_id=13, payroll_id=3, **reversed_dates),
        rows.period(6, time_period_id=14, period_name=""),
    ]


def _input(rng, input_id):
    def random_element_group():
        return {
            "group_name": rng.maybe(rng.choice(_GROUPS)),
            "description": rng.mostly("Net", None, ""),
        }

    def random_balance_feed():
        return {
            "balance_name": rng.maybe(rng.choice(_BALANCES)),
            "scale": rng.maybe(rng.pick(1, -1)),
        }

    element_type_id = input_id % 8
    amount_name = "Net Pay" if _ELEMENTS[element_type_id] == "Net" else "Pay Value"
    return rows.pay_input(
        input_id,
        _ELEMENTS[element_type_id],
        input_name=(
            amount_name
            if input_id < 8
            else rng.pick("Amount", "Note", "Amount Deducted")
        ),
        base_name=rng.pick("amount", "AMOUNT", " Amount", "Pay Value", "Hours", "Note"),
        element_type_id=element_type_id,
        classification=_CLASSES[element_type_id],
        element_groups=rng.items(random_element_group),
        balance_feeds=rng.items(random_balance_feed),
        **rng.mostly(rows.effective_dates(), rows.effective_dates(*rng.span())),
    )


def _generate_units(rng):
    employers = [
        rows.unit(),
        rows.unit(language="F", end=date(2025, 7, 31)),
        rows.unit(rows.EMPLOYER + 1, "Quorvane Ireland", language="F"),
    ]
    other_units = (
        rows.unit(
            rng.randrange(5),
            rng.pick("Dublin", "dublin", *_TEXTS[:4]),
            *rng.span(),
            language=rng.mostly("US", "F"),
        )
        for _ in range(16)
    )
    return employers + _deduplicate(
        other_units, "unit_id", "language", "effective_start_date"
    )


def _generate_lookups(rng):
    meanings = {
        "SEX": {"F": "Female", "M": "Male", "U": "Undisclosed"},
        "COUNTRY": {"GB": "United Kingdom", "NL": "Netherlands", "XX": "Not Stated"},
        "BENEFIT_ITEM": {
            "GYM": "Gym",
            "DENTAL": "Dental",
            "CAR": "Car",
            "EYES": "Eyes",
        },
        "LEDGER": {
            **{name.upper(): name for name in _ELEMENTS[:5]},
            **{"BAL": "Bonus", "LEVY": " levy", "BAL_A": "Gross", "BAL_B": "Gross"},
            **{"BALANCE": "Tax Payable", "BAL_UNFED": ""},
        },
    }
    return [
        rows.lookup(
            lookup_type,
            code,
            meaning,
            description=rng.pick(
                "40|1", "40|1", "41", "|2", "42|", "a|b|c", " | ", "", None
            ),
            tag=rng.mostly(rng.pick("+", "-"), "x", None),
            enabled_flag=rng.mostly("Y", "N"),
            language=language,
            source_lang=rng.mostly(language, "US", "F"),
        )
        for lookup_type, codes in meanings.items()
        for code, meaning in codes.items()
        for language in rng.mostly(rng.pick(["US"], ["US", "F"]), ["F"])
    ]
