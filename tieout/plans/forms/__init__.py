"""Load the wide forms filed by entities into the long-format fact table, and validate them.

A *submission* is the data one entity files in one form for one cut date. An entity sends its forms
together in a *transmission*, identified by a control id (``cidt``), and may do so more than once; a
*form transmission* is one submission within one transmission. A *line key* identifies a row within
a submission, and a *series* is one line of one filer across all cut dates.
"""

ENTITY_KEY = ("tipo_entidad", "codigo_entidad")
FILER_KEY = ("codigo_formato", *ENTITY_KEY)
SUBMISSION_KEY = ("codigo_formato", "fecha_corte", *ENTITY_KEY)
FORM_TRANSMISSION_KEY = (*SUBMISSION_KEY, "cidt")
TRANSMISSION_KEY = ("fecha_corte", *ENTITY_KEY, "cidt")
LINE_KEY = ("cod_unidad_captura", "cod_subcuenta", "consecutivo")
SERIES_KEY = (*FILER_KEY, *LINE_KEY)

# Business names for the forms' first value columns.
OPENED = "col1"
LOANS = "col2"
LENT = "col3"
BALANCE = "col4"
OVERDUE = "col5"
OVERDUE_LOANS, PROVISIONS = "col6", "col7"
