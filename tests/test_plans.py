"""Plan checks: annotation stays in the JVM, and notes are shuffled once."""
from notespark.operators.dictionary_spans import term_match_rows
from notespark.operators.regex_spans import rule_match_rows
from notespark.operators.section_dictionary import load_section_dictionary
from notespark.operators.sections import segment_sections
from notespark.operators.sentences import segment_sentences
from notespark.operators.tokens import tokenize_notes
from notespark.plans import queries as q
from notespark.plans.annotations import redacted_sections, redacted_sentences


def final_plan(df):
    """The adaptive plan as executed (exchange reuse is decided at run time)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    return plan.split("== Initial Plan ==")[0]


def test_no_python_in_annotation_plans(spark, sf001):
    for fn in (q.segment_sections, q.segment_sentences, q.tokenize_notes, q.annotate_regex,
               q.annotate_dictionary, q.merge_phi_spans, q.deidentify_notes):
        plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        for node in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas"):
            assert node not in plan, (fn.__name__, node)


def test_masking_shuffles_notes_once(spark, sf001):
    plan = final_plan(q.deidentify_notes(spark, sf001))
    shuffles = [line for line in plan.splitlines()
                if "Exchange hashpartitioning(doc_id" in line and "ReusedExchange" not in line]
    assert len(shuffles) == 1, shuffles
    assert "ReusedExchange" in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = q.notes_without_sections(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schemas = [line.split("ReadSchema: struct<")[1].split(">")[0] for line in plan.splitlines()
               if "ReadSchema: struct<row_id" in line]
    assert schemas
    for schema in schemas:
        assert sorted(f.split(":")[0] for f in schema.split(",")) == ["category", "doc_type", "row_id", "text"]
    assert "PushedFilters: [IsNotNull(row_id)]" in plan


def test_searches_below_an_explode_run_once(spark):
    notes = spark.createDataFrame([(1, 1, "Plan: a")], "doc_id bigint, doc_type int, text string")
    refs = load_section_dictionary(spark.createDataFrame([(7, 1, "plan")], "section_id int, doc_type int, heading string"))
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert plan(segment_sections(notes, refs)).count("substring_index(") == 1
    assert plan(tokenize_notes(notes)).count("regexp_extract_all(") == 1


def test_offsets_need_no_sort(spark):
    notes = spark.createDataFrame([(1, 1, "Plan: a")], "doc_id bigint, doc_type int, text string")
    rules = spark.createDataFrame([(1, "YEAR", "[0-9]{4}")], "rule_id int, label string, pattern string")
    for found in (tokenize_notes(notes), segment_sentences(notes), rule_match_rows(notes, rules)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "Sort" not in plan and "Window" not in plan and "Exchange" not in plan


def test_tokens_outside_terms_are_not_shuffled(spark):
    notes = spark.createDataFrame([(1, 1, "Plan: a")], "doc_id bigint, doc_type int, text string")
    terms = spark.createDataFrame([("anna example", "NAME", 2)], "term string, label string, n_tokens int")  # made up
    plan = term_match_rows(notes, terms)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def masked_plans(spark):
    """Plans of the sections and the sentences of masked notes.  The name is made up for the test."""
    notes = spark.createDataFrame([(1, 1, "Plan: call Anna Example. Rest.")], "doc_id bigint, doc_type int, text string")
    refs = load_section_dictionary(spark.createDataFrame([(7, 1, "plan")], "section_id int, doc_type int, heading string"))
    rules = spark.createDataFrame([(1, "YEAR", "[0-9]{4}")], "rule_id int, label string, pattern string")
    terms = spark.createDataFrame([("anna example", "NAME", 2)], "term string, label string, n_tokens int")
    found = redacted_sections(notes, refs, rules, terms), redacted_sentences(notes, rules, terms)
    return [(df._jdf.queryExecution().optimizedPlan().toString(), [r.span_text for r in df.orderBy("seq").collect()]) for df in found]


def test_notes_are_masked_once_before_they_are_cut(spark):
    (sections, section_texts), (sentences, sentence_texts) = masked_plans(spark)
    assert section_texts == ["Plan: call [NAME]. Rest."] and sentence_texts == ["Plan: call [NAME].", "Rest."]
    assert "YEAR" not in sections and "YEAR" not in sentences
