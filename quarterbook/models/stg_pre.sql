-- Statement lines, narrowed.
SELECT adsh, report, line, stmt, tag, version, plabel, source_file FROM raw_pre
