"""Training-data preparation: finding, scoring, counting, de-duplicating, mixing and encoding documents.

Each module holds one operator. `clubhouse.llm.queries` applies them to a
folder's `documents` table.
"""
