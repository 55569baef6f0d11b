import pytest
from hypothesis import given, strategies as st

from lakewarden.functions.names import ColumnNameCollision, clean_column_names, clean_name, clean_names


def test_brackets_and_parentheses_are_deleted_spaces_replaced():
    assert clean_name("Host (IP)") == "Host_IP"
    assert clean_name("Severity (Level)") == "Severity_Level"
    assert clean_name("TimeGenerated [Abu Dhabi, Muscat]") == "TimeGenerated_Abu_Dhabi,_Muscat"
    assert clean_name("a\tb\nc") == "abc"


def test_dots_commas_and_case_are_kept():
    assert clean_names(["a.b", "x,y", "MiXeD"]) == ["a.b", "x,y", "MiXeD"]


def test_case_insensitive_collision_is_refused():
    with pytest.raises(ColumnNameCollision):
        clean_names(["a b", "A_b"])


@given(st.text(alphabet=st.sampled_from(list("ab ()[]\t\n._,")), max_size=12))
def test_cleaning_is_idempotent(name):
    assert clean_name(clean_name(name)) == clean_name(name)


def test_dataframe_columns_renamed_in_order(spark):
    df = spark.createDataFrame([(1, "x")], "`Event Id` int, `Host (Name)` string")
    assert clean_column_names(df).columns == ["Event_Id", "Host_Name"]
