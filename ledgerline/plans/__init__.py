"""Jobs: each composes operators over tables read from a folder of extracts."""
