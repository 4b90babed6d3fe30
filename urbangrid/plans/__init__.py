"""Jobs: each reads the raw tables below a data folder and returns a DataFrame.

``jobs`` holds one function per report or table, with the signature
``(spark, root, **parameters)``; ``refresh`` runs the stages in order with
resume. Jobs that persist tables or models write below the session's shared
checkpoint folder (see ``urbangrid.session.workspace``).
"""
