"""Word counts and the rule-based tagger on made-up sentences."""

from lakeshore.plans import text


def test_word_counts_keep_case_and_punctuation(spark):
    # Made-up document texts, with every kind of white space and an empty/NULL text.
    docs = spark.createDataFrame([(1, "The cat.\tthe  cat\n"), (2, "Cat\r\f\u000bthe"), (3, ""), (4, None)],
                                 "doc_id long, text string")
    counts = {r.word: r["count"] for r in text.word_counts(docs).collect()}
    assert counts == {"The": 1, "cat.": 1, "the": 2, "cat": 1, "Cat": 1}


def test_tagger_finds_proper_nouns_not_sentence_starts(spark):
    # Made-up prose: capitalised words that open a sentence are not proper nouns.
    docs = spark.createDataFrame([
        (1, "Yesterday Anna met Bruno in Paris. Then they left for Rome!"),
        (2, "\"Anna\" said: the (Paris) trip was 12 days."),
        (3, "Word"), (4, ""), (5, None)], "doc_id long, text string")
    tagged = text.tag_tokens(docs, text.lexicon_frame(spark))
    tags = {(r.doc_id, r.token): r.tag for r in tagged.collect()}
    assert tags[(1, "Yesterday")] == "NN" and tags[(1, "Then")] != "NNP"
    assert tags[(1, "Anna")] == tags[(1, "Bruno")] == tags[(1, "Paris")] == tags[(1, "Rome")] == "NNP"
    assert tags[(1, "in")] == "IN" and tags[(2, "12")] == "CD" and tags[(2, "Paris")] == "NNP"
    top = {r.word: r["count"] for r in text.proper_noun_counts(tagged).collect()}
    assert top == {"Paris": 2, "Anna": 1, "Bruno": 1, "Rome": 1}
