"""DataFrame-to-DataFrame transforms: column rules, change capture, merges, joins."""
