"""Preparing text corpora for training language models.

Each module holds one operator over DataFrames of documents, pages or urls;
:mod:`eddy.llm.jobs` applies them to a folder of tables.  Nothing outside this
package imports it.
"""
