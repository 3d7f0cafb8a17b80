WITH ${keyed_metrics}
SELECT * FROM keyed
