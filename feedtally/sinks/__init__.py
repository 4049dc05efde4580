"""Writers for exporting text reports and dictionary XML."""
