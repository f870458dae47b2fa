"""Field-level diffs of person documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    format_string,
    get,
    map_from_entries,
    map_zip_with,
    size,
    struct,
    transform,
    when,
)

from crewledger.functions import alias_columns
from crewledger.operators.changes import CHANGE_TYPE, REMOVED, classify_change
from crewledger.plans.extract.layout import (
    DOCUMENT_SCHEMA,
    HIRE_SCHEMA,
    JOB_SCHEMA,
    PERSON_SCHEMA,
    PERSON_ID,
    VALUE_BLOCKS,
)
from crewledger.sources.schemas import ID, TEXT, make_struct

FIELD_CHANGE_SCHEMA = make_struct(
    change_type=TEXT,
    Person_Id=ID,
    field=TEXT,
    field_change=TEXT,
    new_value=TEXT,
    old_value=TEXT,
)

_ARRAY_FIELDS = ("Asg", *VALUE_BLOCKS)


def field_changes(changes: DataFrame) -> DataFrame:
    """Return a ``FIELD_CHANGE_SCHEMA`` row per field in either version of each changed document.

    ``changes`` comes from ``changes_only``. A field is identified by its path, such as ``Last_Name``
    or ``Asg[0].Hire[0].Termination_Date``, and is added or removed with its parent array item.

    Indexes refer to positions in the old array. Items in both arrays keep their old index. An added
    item reuses the index of a removed item, or is appended if none is available.
    """

    def diff_field(_: Column, new: Column, old: Column) -> Column:
        value_columns = alias_columns(new_value=new["text"], old_value=old["text"])
        return struct(classify_change(new, old).alias("field_change"), *value_columns)

    new_document = col("current")
    old_document = col("previous")
    current = when(col(CHANGE_TYPE) != REMOVED, struct(*DOCUMENT_SCHEMA.names))
    indexed_arrays = {
        f"{side}_{name}": _with_occurrence_index(document[name])
        for side, document in (("new", new_document), ("old", old_document))
        for name in _ARRAY_FIELDS
    }
    aligned_arrays = {
        f"new_{name}": _align_to_old_items(f"new_{name}", f"old_{name}")
        for name in _ARRAY_FIELDS
    }
    diffs = map_zip_with(
        _flatten_to_path_map(new_document, "new"),
        _flatten_to_path_map(old_document, "old"),
        diff_field,
    )
    return (
        changes.withColumn("current", current)
        .withColumns(indexed_arrays)
        .withColumns(aligned_arrays)
        .select(CHANGE_TYPE, PERSON_ID, explode(diffs).alias("field", "outcome"))
        .select(CHANGE_TYPE, PERSON_ID, "field", "outcome.*")
    )


def _with_occurrence_index(items: Column) -> Column:
    """Pair each ``item`` with its zero-based occurrence index to distinguish duplicates."""

    def index_item(item: Column, index: Column) -> Column:
        prior_duplicates = F.filter(
            F.slice(items, 1, index), lambda other: other.eqNullSafe(item)
        )
        return struct(*alias_columns(item=item, repeat=size(prior_duplicates)))

    return coalesce(transform(items, index_item), array())


def _align_to_old_items(new_column: str, old_column: str) -> Column:
    """Align the new items to the old array's positions, leaving null in unfilled positions."""
    removed = array_except(old_column, new_column)
    added = array_except(new_column, old_column)

    def replace_if_removed(item: Column) -> Column:
        removed_position = array_position(removed, item).cast("int")
        return when(removed_position == 0, item).otherwise(
            get(added, removed_position - 1)
        )

    return concat(
        transform(old_column, replace_if_removed),
        F.slice(added, size(removed) + 1, size(added)),
    )


def _flatten_to_path_map(document: Column, side: str) -> Column:
    """Map each field path to a struct holding its ``text``. A null document gives an empty map."""

    def flatten_array(name: str) -> Column:
        def flatten_element(element: Column, index: Column) -> Column:
            return when(
                element.isNotNull(), _item_entries(name, element["item"], index)
            )

        return flatten(array_compact(transform(f"{side}_{name}", flatten_element)))

    person_entries = _record_entries(
        document, [name for name in PERSON_SCHEMA.names if name != PERSON_ID], ""
    )
    all_entries = concat(person_entries, *map(flatten_array, _ARRAY_FIELDS))
    return map_from_entries(when(document.isNotNull(), all_entries).otherwise(array()))


def _item_entries(name: str, item: Column, index: Column) -> Column:
    if name in VALUE_BLOCKS:
        return array(_make_map_entry(item, f"{name}[%d].{VALUE_BLOCKS[name]}", index))

    def flatten_hire(hire: Column, hire_index: Column) -> Column:
        return _record_entries(
            hire, HIRE_SCHEMA.names, "Asg[%d].Hire[%d].", index, hire_index
        )

    hire_entries = flatten(transform(item["Hire"], flatten_hire))
    return concat(
        _record_entries(item, JOB_SCHEMA.names, "Asg[%d].", index), hire_entries
    )


def _record_entries(
    record: Column, field_names: Sequence[str], prefix: str, *indexes: Column
) -> Column:
    return array(
        *[
            _make_map_entry(record[name], prefix + name, *indexes)
            for name in field_names
        ]
    )


def _make_map_entry(value: Column, path_template: str, *indexes: Column) -> Column:
    # Wrap the value in a struct to distinguish a null value from a missing field.
    wrapped_value = struct(value.cast("string").alias("text"))
    return struct(
        *alias_columns(path=format_string(path_template, *indexes), value=wrapped_value)
    )
