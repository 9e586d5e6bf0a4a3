"""Prepare text corpora for language model training: filtering, deduplication, scoring, archiving and mixing.

A *documents* table has an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise, null
text is treated as empty, a null id is a valid id, duplicate rows get the same result, empty input produces empty
output, and extra columns pass through unless an output column of the same name replaces them.
"""
