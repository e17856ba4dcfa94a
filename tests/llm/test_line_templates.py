import re
from collections import Counter, defaultdict

from pyspark.sql.functions import lit

from shoptide.llm import queries
from shoptide.llm.line_templates import (
    build_recurring_line_report,
    remove_recurring_lines,
)
from tests.llm.support import CLASHING_NAMES, make_documents, random_text, random_words
from tests.support import collect_sorted_rows


def masked_tokens(line):
    tokens = re.findall(r"\S+", line, re.ASCII)
    masked = ["<*>" if re.search("[0-9@]|://", token) else token for token in tokens]
    return tuple(masked if any(map(str.isalpha, "".join(masked))) else tokens)


def find_repeated_lines(rows):
    """Map each text to the line numbers of its duplicate long lines.

    Only lines found in two or more distinct texts count, and the first occurrence is excluded.
    """
    passages = defaultdict(list)
    duplicate_lines = defaultdict(set)
    for text in dict.fromkeys(text for _, text in sorted(rows)):
        for line_no, line in enumerate(text.split("\n")):
            tokens = masked_tokens(line)
            if len(tokens) - tokens.count("<*>") <= 50:
                tokens = tuple(re.findall(r"\S+", line, re.ASCII))
            if len(tokens) > 50:
                passages[tokens].append((text, line_no))
    for occurrences in passages.values():
        for text, line_no in occurrences[1:] if len(dict(occurrences)) >= 2 else []:
            duplicate_lines[text].add(line_no)
    return duplicate_lines


def reference_template_report(rows):
    """Build the expected report for the default rules using a dict-based parse tree."""
    leaves = defaultdict(lambda: defaultdict(list))
    for text in {text for _, text in rows}:
        for line_no, tokens in enumerate(map(masked_tokens, text.split("\n"))):
            if tokens:
                leaves[len(tokens), tokens[:2]][tokens[2:]].append((text, line_no))
    removed_lines = find_repeated_lines(rows)
    for variants in leaves.values():
        line_counts, variant_counts, templates = Counter(), Counter(), defaultdict(list)
        for suffix, occurrences in variants.items():
            variant_counts.update(enumerate(suffix))
            line_counts.update(dict.fromkeys(enumerate(suffix), len(occurrences)))
        constants = {
            key
            for key in line_counts
            if line_counts[key] >= 5 and 4 * variant_counts[key] >= len(variants)
        }
        for suffix, occurrences in variants.items():
            template = tuple(key for key in enumerate(suffix) if key in constants)
            templates[
                template if 2 * len(template) >= len(suffix) else suffix
            ] += occurrences
        for occurrences in templates.values():
            for text, line_no in occurrences if len(dict(occurrences)) >= 5 else []:
                removed_lines[text].add(line_no)

    def clean_text(text):
        return "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if line_no not in removed_lines[text]
        )

    return [
        (
            doc_id,
            clean_text(text),
            len(removed_lines[text]),
            sorted(removed_lines[text]),
        )
        for doc_id, text in rows
    ]


def test_corpus_boilerplate_matches_reference_implementation(spark, corpus, corpus_dir):
    expected = reference_template_report(
        collect_sorted_rows(corpus.select("doc_id", "text"))
    )
    assert 0 < sum(row[2] > 0 for row in expected) < len(expected)
    assert collect_sorted_rows(queries.boilerplate_lines(spark, corpus_dir)) == expected


def test_removes_templates_with_variable_fields_and_keeps_prose(spark):
    rows, expected = [], []
    # The names and addresses are synthetic test data.
    for doc_id, name in enumerate(random_words(1, 6)):
        content = [
            f"It is {random_text(doc_id + 10, 8)}",
            "",
            f"{doc_id} {doc_id * 7} | 3.{doc_id}",
        ]
        content += ["Only four texts have this line."] * (doc_id < 4)
        boilerplate = [
            f"Posted by {name} in the forum on 2031-04-0{doc_id}",
            f"Posted by {name} through our mobile app today",
            f" Page {doc_id}\tof  12\r",
            f"Write to {name}@example.invalid or see https://example.invalid/{name}",
            f"{random_text(2, 40)} {name} {random_text(3, 30)}",
        ]
        rows.append((doc_id, "\n".join([boilerplate[0], *content, *boilerplate[1:]])))
        expected.append((doc_id, "\n".join(content), 5))
    assert (
        collect_sorted_rows(
            build_recurring_line_report(make_documents(spark, rows)).drop(
                "removed_lines"
            )
        )
        == expected
    )


def test_long_lines_are_compared_token_by_token(spark):
    def fill_template(seed, positions, name):
        return " ".join(
            name if pos in positions else word
            for pos, word in enumerate(random_words(seed, 162))
        )

    rows, expected = [], []
    for doc_id, name in enumerate(random_words(1, 6)):
        nine_fields = fill_template(2, range(5, 162, 18), name)
        half_fields = fill_template(3, range(2, 162, 2), name)
        over_half_fields = fill_template(4, [3, *range(2, 162, 2)], name)
        rows.append((doc_id, "\n".join([nine_fields, over_half_fields, half_fields])))
        expected.append((doc_id, over_half_fields, 2, [0, 2]))
    assert (
        collect_sorted_rows(build_recurring_line_report(make_documents(spark, rows)))
        == expected
    )


def test_keeps_only_first_occurrence_of_passage_below_boilerplate_threshold(spark):
    in_two_docs, in_four_docs, in_five_docs, in_one_doc = (
        random_text(seed, 51) for seed in range(4)
    )
    short_line = random_text(4, 50)
    cases = [
        (None, [in_four_docs, in_five_docs], [0, 1]),
        (1, [short_line, in_four_docs, in_five_docs, in_four_docs], [2, 3]),
        (2, [in_five_docs, in_four_docs, short_line, in_two_docs], [0, 1]),
        (3, [f" {in_two_docs}\r", in_four_docs, in_five_docs], [0, 1, 2]),
        (4, [in_one_doc, in_five_docs, in_one_doc], [1]),
    ]
    cases += [(doc_id + 10, lines, removed) for doc_id, lines, removed in cases[1:]]
    docs_df = make_documents(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines, _ in reversed(cases)]
    )
    assert collect_sorted_rows(build_recurring_line_report(docs_df)) == [
        (
            doc_id,
            "\n".join(
                line for line_no, line in enumerate(lines) if line_no not in removed
            ),
            len(removed),
            removed,
        )
        for doc_id, lines, removed in cases
    ]


def test_passage_dedup_ignores_dates_but_matches_numeric_lines_exactly(spark):
    def make_text(day, start):
        return f"{random_text(1, 51)} 2031-04-0{day}\nSales {' '.join(map(str, range(start, start + 52)))}"

    docs_df = make_documents(
        spark, [(1, make_text(1, 100)), (2, make_text(2, 200)), (3, make_text(3, 100))]
    )
    assert collect_sorted_rows(
        build_recurring_line_report(docs_df).select("doc_id", "removed_lines")
    ) == [(1, []), (2, [0]), (3, [0, 1])]


def test_handles_edge_case_rows(spark):
    body = "\n".join(random_text(seed, 5) for seed in range(20_000))
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, "\n \n", "\n \n"),
        (4, "Menu", ""),
        (None, "Menu\nno id", "no id"),
    ]
    cases += [(5, "Menu\ntwice", "twice")] * 2 + [(5, "other\nMenu\n", "other\n")]
    cases += [
        (6, "Menu\n" * 20_000 + body, body),
        (7, "one text only\n" * 9, "one text only\n" * 9),
    ]
    cases += [
        (doc_id, "a text with many copies", "a text with many copies")
        for doc_id in range(10, 20)
    ]
    docs_df = make_documents(spark, [case[:2] for case in cases]).withColumn(
        "n_chars", lit(-1)
    )
    expected = [
        (doc_id, text, *CLASHING_NAMES, None if text is None else len(text))
        for doc_id, _, text in cases
    ]
    result_df = remove_recurring_lines(docs_df)
    assert result_df.columns == docs_df.columns
    assert Counter(collect_sorted_rows(result_df)) == Counter(expected)
