"""berth: set-wise data jobs for a sea-voyage booking site, written on PySpark.

The site keeps one JSON document per account holder and changes it one
record at a time from the browser.  This package applies the same rules to
whole tables and streams: it folds the document write log into current user
state, screens card and passenger forms, decodes selections carried in page
URLs, reconciles bookings with the offer catalog and builds sign-in
sessions, gates and booking funnels.

Layout:
    functions/  column expressions (URL parts, e-mail and card rules, parsing)
    sources/    fixed-schema readers, write-log validation, versioned stores
    operators/  DataFrame-to-DataFrame operators (state fold, screening, ...)
    plans/      named jobs that read the raw tables and compose operators
    streaming/  Structured Streaming versions of the state and log jobs
"""

__all__ = ["session"]
