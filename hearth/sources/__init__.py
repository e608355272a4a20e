"""Landed-table readers, payload decoders, file sinks and job storage."""
