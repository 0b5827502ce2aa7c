"""DataFrame -> DataFrame transforms; each works on a table or a micro-batch."""
