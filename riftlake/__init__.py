"""riftlake: a lakehouse of ranked-ladder players and their matches on Apache Spark.

Bronze documents (player snapshots, match documents, champion mastery and match timelines)
become silver tables, a flat gold match table, a daily gold player table and a relational
warehouse copy, plus reports over them. All work is expressed with Spark DataFrames.
"""
