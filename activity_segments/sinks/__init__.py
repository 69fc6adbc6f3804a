"""Writers: validated tables with their quarantine, the segment report and text exports."""
