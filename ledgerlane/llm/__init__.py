"""Preparation of text for training language models.

Each module holds one operator over DataFrames of documents, web pages or
conversations, and the job that applies it to a stored table.
"""
