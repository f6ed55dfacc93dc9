-- uses _records
SELECT source_system, completeness_score FROM keyed
