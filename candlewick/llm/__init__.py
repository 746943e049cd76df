"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer `doc_id` column and a `text` column.
Unless stated otherwise, words are delimited by ASCII whitespace. Nothing else in the library
depends on this package.
"""
