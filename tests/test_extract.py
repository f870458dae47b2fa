"""Tests for person documents, deliveries and the state persisted between extract runs."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import date, datetime
from pathlib import Path
from xml.etree import ElementTree

import pytest

from crewledger import Tables
from crewledger.jobs.deliveries import (
    CsvDelivery,
    FieldDelivery,
    FieldMode,
    XmlDelivery,
)
from crewledger.jobs.extract import (
    deliver_changed_fields,
    deliver_xml,
    record_baseline,
    run_extract,
)
from crewledger.jobs.extract_runs import ExtractRuns
from crewledger.plans.extract.documents import person_documents
from crewledger.plans.extract.layout import (
    HIRE_SCHEMA,
    JOB_SCHEMA,
    PERSON_SCHEMA,
    VALUE_BLOCKS,
)
from crewledger.settings import RUN_DATE
from crewledger.sql_definitions import sql_definition
from tests.support.compare import run_sql, values
from tests.support.failures import stopped_at
from tests.support.rows import address, email, job, person, service

RUN_TIME = datetime(2025, 8, 28, 6, 5, 4)


@pytest.fixture
def staff(spark, source):
    return lambda **tables: Tables.from_folder(spark, source(**tables))


def flatten_document(document: dict) -> dict:
    """Flatten a document into a mapping of field path to string value, preserving nulls."""
    flat = {name: document[name] for name in PERSON_SCHEMA.names if name != "Person_Id"}
    for index, assignment in enumerate(document["Asg"]):
        flat |= {f"Asg[{index}].{name}": assignment[name] for name in JOB_SCHEMA.names}
        for hire in assignment["Hire"]:
            flat |= {
                f"Asg[{index}].Hire[0].{name}": hire[name] for name in HIRE_SCHEMA.names
            }
    for block, field in VALUE_BLOCKS.items():
        flat |= {
            f"{block}[{index}].{field}": value
            for index, value in enumerate(document[block])
        }
    return {path: None if value is None else str(value) for path, value in flat.items()}


def flatten_documents_by_person(documents_df) -> dict:
    return {
        row["Person_Id"]: flatten_document(row)
        for row in documents_df.toArrow().to_pylist()
    }


def count_records_ignoring_order(fields_by_person: dict) -> Counter:
    """Count each person's records and list items, ignoring list positions."""
    items = defaultdict(set)
    for person_id, fields in fields_by_person.items():
        for path, value in fields.items():
            prefix = re.match(r"(\w+\[\d+\])?", path)[0]
            items[person_id, prefix].add((re.sub(r"\[\d+\]", "", path), value))
    return Counter(
        (person_id, frozenset(item)) for (person_id, _), item in items.items()
    )


def parse_person_element(element: ElementTree.Element) -> dict:
    """Parse a Person XML element into a document dict."""

    def parse(parent, tag, names):
        return {name: parent.findtext(f"{tag}/{name}") for name in names}

    assignments = [
        parse(block, "Asg_details", JOB_SCHEMA.names)
        | {
            "Hire": [
                parse(hire, "Hire_Date", HIRE_SCHEMA.names)
                for hire in block.findall("Hire")
            ]
        }
        for block in element.findall("Asg")
    ]
    tags = {
        "Postal": "Postal_code",
        "Email": "Email_address",
        "Person_type": "System_person",
    }
    list_fields = {
        name: [
            block.findtext(f"{tags[name]}/{field}") for block in element.findall(name)
        ]
        for name, field in VALUE_BLOCKS.items()
    }
    return (
        parse(element, "Person_Details", PERSON_SCHEMA.names)
        | {"Asg": assignments}
        | list_fields
    )


def test_person_document_eligibility_and_contents(staff):
    next_year = date(2026, 1, 1)
    tables = staff(
        people=[
            person(1, contact_person_id=3),
            person(2, start=next_year),
            person(
                3,
                emails=[email("z@example.org"), email("m@example.org")],
                first_name=None,
            ),
        ],
        assignments=[
            job(1),
            job(1, start=next_year, assignment_type="N"),
            job(2, start=next_year, manager_assignment_id=3),
            job(3),
        ],
        service_periods=[service(2, start=next_year)],
        addresses=[
            address(postal_code="B"),
            address(postal_code="A", end=date(2021, 1, 1)),
            address(postal_code="older", creation_date=datetime(2019, 1, 1)),
        ],
    )
    documents = {
        row.Person_Id: row for row in person_documents(tables, RUN_DATE).collect()
    }
    assert sorted(documents) == [1, 2], "a contact is left out, a future hire is not"
    assert documents[1].Asg == [], "an older job does not stand in for the latest"
    assert documents[1].Postal == ["A", "B"]
    [assignment] = documents[2].Asg
    assert (assignment.Manager_Name, assignment.Manager_Email_Address) == (
        "Last3",
        "m@example.org",
    )
    assert assignment.Hire[0].Hire_Date == next_year


def test_xml_files_and_single_documents_round_trip(spark, messy, output):
    expected = flatten_documents_by_person(
        person_documents(Tables.from_folder(spark, messy), RUN_DATE)
    )
    rows = deliver_xml(spark, messy, output).collect()
    path = ExtractRuns(output).successes()[0].delivered["emp"]

    roots = [
        ElementTree.parse(file).getroot() for file in Path(str(path)).glob("*.xml")
    ]
    parsed_docs = [parse_person_element(element) for root in roots for element in root]
    assert {
        int(doc["Person_Id"]): flatten_document(doc) for doc in parsed_docs
    } == expected
    assert len(rows) == len(parsed_docs) == len(expected)
    for row in rows:
        element = ElementTree.fromstring(row.document)
        assert (
            flatten_document(parse_person_element(element)) == expected[row.Person_Id]
        )
        blocks = ("Asg", "Asg/Hire", "Postal", "Email", "Person_type")
        assert list(row[2:7]) == [len(element.findall(block)) for block in blocks]
        assert row.Person_Number == (expected[row.Person_Id]["Person_Number"] or None)

    fetched = ElementTree.fromstring(XmlDelivery().fetch(path, rows[0].Person_Id))
    assert (
        flatten_document(parse_person_element(fetched)) == expected[rows[0].Person_Id]
    )
    assert XmlDelivery().fetch(path, -1) is None


def test_xml_stays_well_formed_with_control_characters_and_markup(
    spark, source, output
):
    # The corrupted name is synthetic test data.
    folder = source(people=[person(last_name="a\x01b</Person><Person>")])
    [row] = deliver_xml(spark, folder, output).collect()
    assert (
        parse_person_element(ElementTree.fromstring(row.document))["Last_Name"]
        == "a\ufffdb</Person><Person>"
    )


def test_both_deliveries_receive_the_same_people(spark, messy, output):
    person_count = run_sql(messy, sql_definition("person_extract")).num_rows
    csv_row_count = run_sql(messy, sql_definition("extract_csv_delivery")).num_rows
    receipts_df = run_extract(spark, messy, output).drop("output_path")
    assert values(receipts_df) == [
        ("Employee", "TEXT", csv_row_count, person_count),
        ("emp", "XML", person_count, person_count),
    ]


def test_empty_extract_writes_well_formed_files(spark, source, output):
    assert values(run_extract(spark, source(), output), "records", "persons") == [
        (0, 0),
        (0, 0),
    ]
    [file] = [path for path in Path(str(output)).rglob("*.xml") if path.is_file()]
    assert len(ElementTree.parse(file).getroot()) == 0


def test_baseline_only_run_skips_delivery_and_next_run_has_no_changes(staff, output):
    emails = [email("a@example.org"), email("b@example.org")]
    runs = ExtractRuns(output)
    first = runs.run(
        staff(people=[person(emails=emails)]), "first", RUN_DATE, baseline_only=True
    )
    assert not [
        path for path in Path(str(output)).rglob("*") if path.suffix in (".csv", ".xml")
    ]

    reordered = staff(people=[person(emails=emails[::-1])])
    second = runs.run(
        reordered, "second", RUN_DATE, changes_only=True, run_time=RUN_TIME
    )
    assert second.changes().isEmpty()
    assert second.delivered["Employee"].name == "Employee_28_08_2025_06_05_04.csv"
    assert first.baseline().count() == 1


def test_failed_and_killed_runs_do_not_lose_changes(staff, output):
    @dataclass(frozen=True)
    class FailingDelivery(XmlDelivery):
        def write(self, documents, folder, run_time):
            raise ConnectionError

    runs = ExtractRuns(output)
    updated = staff(people=[person(2, title="Dr"), person(3)])
    runs.run(
        staff(people=[person(1), person(2)]), "first", RUN_DATE, baseline_only=True
    )
    with pytest.raises(ConnectionError):
        runs.run(
            updated,
            "second",
            RUN_DATE,
            [CsvDelivery(), FailingDelivery()],
            changes_only=True,
        )
    with stopped_at("run_log/00000005.json"):
        runs.run(updated, "second", RUN_DATE, changes_only=True)
    run = ExtractRuns(output).run(updated, "second", RUN_DATE, changes_only=True)

    assert run.compared_with == "first"
    delivered = values(run.received_by(CsvDelivery()), "Person_Id", "change_type")
    assert delivered == [(1, "removed"), (2, "changed"), (3, "added")]
    documents = values(run.received_by(XmlDelivery()), "Person_Id", "document")
    assert [
        (person_id, ElementTree.fromstring(xml).get("change_type"))
        for person_id, xml in documents
    ] == delivered
    assert (
        runs.run(updated, "second", RUN_DATE, changes_only=True).folder.name
        == run.folder.name
    )
    statuses = "started succeeded started failed started started succeeded"
    assert [entry["status"] for entry in runs.log] == statuses.split()


def test_applying_field_changes_to_baseline_reproduces_current_extract(
    spark, sample_data, output
):
    changes = deliver_changed_fields(spark, sample_data / "sf0.01", output).collect()
    old, new = (
        flatten_documents_by_person(run.baseline())
        for run in ExtractRuns(output).successes()
    )

    patched = {person_id: dict(fields) for person_id, fields in old.items()}
    for row in (row for row in changes if row.mode == FieldMode.CHANGED_FIELDS):
        assert row.field_change != "unchanged" and row.old_value is None
        if row.field_change == "removed":
            del patched[row.Person_Id][row.field]
        else:
            patched.setdefault(row.Person_Id, {})[row.field] = row.new_value
    remaining = {person_id: fields for person_id, fields in patched.items() if fields}
    assert (
        count_records_ignoring_order(remaining)
        == count_records_ignoring_order(new)
        != count_records_ignoring_order(old)
    )

    marked_rows = [
        row for row in changes if row.mode == FieldMode.MARKED_WITH_OLD_VALUES
    ]
    assert {row.field_change for row in marked_rows} == {
        "added",
        "changed",
        "removed",
        "unchanged",
    }
    for row in marked_rows:
        previous_value = (
            row.new_value if row.field_change == "unchanged" else row.old_value
        )
        assert previous_value == old.get(row.Person_Id, {}).get(row.field)


def test_unchanged_list_items_are_not_delivered_as_changes(staff, output):
    def build_people(*email_lists):
        return [
            person(n, emails=list(map(email, emails)))
            for n, emails in enumerate(email_lists)
        ]

    runs = ExtractRuns(output)
    delivery = FieldDelivery(FieldMode.CHANGED_FIELDS)
    runs.run(
        staff(people=build_people("mz", "mmz", "mz")),
        "first",
        RUN_DATE,
        baseline_only=True,
    )
    updated = staff(people=build_people("amz", "mz", "am"))
    df = runs.run(
        updated, "second", RUN_DATE, [delivery], changes_only=True
    ).received_by(delivery)
    assert values(df, "Person_Id", "field", "field_change", "new_value") == [
        (0, "Email[2].Work_Email_Address", "added", "a"),
        (1, "Email[1].Work_Email_Address", "removed", None),
        (2, "Email[1].Work_Email_Address", "changed", "a"),
    ]


def test_baselines_for_different_dates_get_distinct_run_ids(spark, source, output):
    folder = source(people=[person()])
    for run_number, as_of in enumerate([date(2025, 1, 1), date(2025, 1, 2)], start=1):
        stored_df = record_baseline(spark, folder, output, as_of)
        assert values(stored_df, "run_id", "as_of") == [(f"run_{run_number}", as_of)]


def test_field_delivery_requires_changes_only_mode(staff, output):
    with pytest.raises(ValueError, match="changes-only"):
        ExtractRuns(output).run(
            staff(), "whole", RUN_DATE, [FieldDelivery(FieldMode.CHANGED_FIELDS)]
        )
