from pricelake.cli import main

raise SystemExit(main())
