"""Jobs that turn collected documents into language-model training data.

Each module holds one operator: a function from a ``documents`` DataFrame (``doc_id``, ``text``, and
``lang`` where labels are learned) to a result DataFrame.  ``queries`` applies each of them to a
folder of tables.
"""
