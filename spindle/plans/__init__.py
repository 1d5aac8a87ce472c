"""Bundled jobs over a folder of tables, one function of (spark, folder) per job.

Each job reads the tables it needs from the folder, runs the operators, and
returns the result DataFrame. Jobs that write (a log, a stream sink) write
under a new folder of the session's checkpoint root and return what they
wrote, read back.
"""
