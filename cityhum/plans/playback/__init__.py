"""Map playback: timeline, slices, legends and colours."""
