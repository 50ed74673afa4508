"""Operators that prepare text for training language models.

Each module holds one operator as DataFrame functions; :mod:`tierlake.llm.jobs`
applies them to the tables of a folder. Common rules: a NULL text is an empty
text, operators read whole texts, and a column that an operator adds replaces
an input column of the same name.
"""
