"""Corpus preparation for language-model training: filtering, deduplication, scoring and mixing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, they return every input row with result columns appended, under these rules:

* A result column replaces any input column of the same name. Other columns pass through unchanged.
* Null text is treated as having no words and no lines.
* Rows with the same ``doc_id`` and ``text`` count as one document and all get the same result.
* Documents are ordered by ``doc_id``, nulls last, with ties broken by a hash of the text.
* Empty input produces an empty DataFrame with the usual output schema.
"""
